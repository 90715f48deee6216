SELECT customer, max_order_rank FROM live_day_counts
