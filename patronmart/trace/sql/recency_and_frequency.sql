SELECT customer, order_times, first_order_date, last_order_date,
    first_ship_date, last_ship_date, days_from_last_purchase
FROM {marts.order_frequency_rank}
JOIN {marts.nth_ship_dates} USING (customer)
JOIN {marts.category_recency} USING (customer)
