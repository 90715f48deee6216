SELECT order_month, method_name,
    count(*) AS line_count,
    count(cancel_dt) AS cancelled,
    count(return_dt) FILTER (cancel_dt IS NULL) AS returned,
    (cancelled + returned) / line_count AS lost_share,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (
        order_id NOT IN (SELECT order_id FROM live WHERE order_id IS NOT NULL)
    ) AS void_orders
FROM priced
WHERE order_date <= '2020-03-15'
GROUP BY order_month, method_name
