WITH gaps AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer, goods ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer, goods, order_date FROM bought WHERE goods IS NOT NULL)
)
SELECT goods,
    count(DISTINCT customer) AS buyers,
    count(DISTINCT customer) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS gap_count,
    avg(gap) AS mean_days,
    CAST(list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS INTEGER) AS median_days,
    CAST(list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10] AS INTEGER) AS p90_days
FROM gaps
GROUP BY goods
