SELECT customer, f_rank FROM {marts.order_frequency_rank}
