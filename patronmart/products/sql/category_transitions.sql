WITH day_types AS (
    SELECT DISTINCT customer, order_rank, goods_type,
        order_rank < max(order_rank) OVER (PARTITION BY customer) AS has_next
    FROM mart_lines
),
origins AS (
    SELECT *, count(*) OVER (PARTITION BY goods_type) AS type_days FROM day_types WHERE has_next
)
SELECT a.goods_type AS from_type, b.goods_type AS to_type,
    count(*) AS moves,
    count(DISTINCT a.customer) AS customer_count,
    count(*) / type_days AS share
FROM origins AS a JOIN day_types AS b ON a.customer = b.customer AND a.order_rank + 1 = b.order_rank
WHERE a.goods_type IS NOT NULL AND b.goods_type IS NOT NULL
GROUP BY a.goods_type, b.goods_type, type_days
