SELECT customer, order_times, max_order_rank, future_days,
    max_order_rank - order_times - future_days AS unlisted_days
FROM {marts.order_frequency_rank}
JOIN live_day_counts USING (customer)
JOIN (
    SELECT customer, count(DISTINCT order_date) FILTER (order_date > '2020-03-15') AS future_days
    FROM live
    GROUP BY customer
) USING (customer)
WHERE order_times <> max_order_rank
