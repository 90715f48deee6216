SELECT frequency.*, last_ship_date
FROM {marts.order_frequency_rank} AS frequency JOIN {marts.nth_ship_dates} USING (customer)
