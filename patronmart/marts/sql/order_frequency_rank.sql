SELECT customer,
    'F' || least(count(DISTINCT order_date), 4) AS f_rank,
    count(DISTINCT order_date) AS order_times,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM mart_lines
GROUP BY customer
