WITH judged AS (
    SELECT *,
        (SELECT count(*) FROM customers WHERE customer = priced.customer) AS customer_rows,
        (SELECT count(*) FROM goods_work WHERE goods = priced.goods) AS goods_rows
    FROM priced
)
SELECT order_month, fate,
    count(*) AS line_count,
    coalesce(sum(CAST(price AS DECIMAL(28, 2)) * qty), 0) AS gross,
    CAST(sum(if(fate = 'kept', customer_rows * goods_rows, 0)) AS BIGINT) AS mart_line_count
FROM (
    SELECT *,
        CASE
            WHEN cancel_dt IS NOT NULL THEN 'cancelled'
            WHEN return_dt IS NOT NULL THEN 'returned'
            WHEN order_dt IS NULL THEN 'undated'
            WHEN order_date > '2020-03-15' THEN 'future'
            WHEN customer_rows = 0 THEN 'unknown_customer'
            WHEN goods_rows = 0 THEN 'unknown_goods'
            ELSE 'kept'
        END AS fate
    FROM judged
)
GROUP BY order_month, fate
