WITH lines AS (
    SELECT *, (
        SELECT max(order_month) FROM bought AS earlier
        WHERE earlier.customer = line.customer AND earlier.order_month < line.order_month
    ) AS previous_month
    FROM bought AS line
)
SELECT order_month,
    CASE
        WHEN previous_month IS NULL THEN 'new'
        WHEN date_diff('month', previous_month, order_month) <= 12 THEN 'repeat'
        ELSE 'returning'
    END AS buyer_kind,
    count(DISTINCT customer) AS buyers,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(value), 0) AS net_sales
FROM lines
GROUP BY 1, 2
