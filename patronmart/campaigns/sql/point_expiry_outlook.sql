WITH balances AS (
    SELECT *, count(nullif(line_id, '')) OVER (PARTITION BY customer) > 0 AS reachable
    FROM customers
    QUALIFY row_number() OVER (
        PARTITION BY customer ORDER BY expires_dt DESC NULLS LAST, point DESC NULLS LAST
    ) = 1
)
SELECT CAST(date_trunc('month', expires_dt) AS DATE) AS expiry_month,
    coalesce(f_rank, 'F0') AS f_rank,
    count(*) AS customer_count,
    CAST(sum(point) AS BIGINT) AS points,
    CAST(sum(if(reachable, point, 0)) AS BIGINT) AS reachable_points
FROM balances LEFT JOIN {marts.order_frequency_rank} USING (customer)
WHERE expires_dt >= '2020-03-15' AND point > 0
GROUP BY 1, 2
