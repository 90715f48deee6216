WITH spends AS (
    SELECT customer, coalesce(sum(value), 0) AS spend
    FROM bought
    WHERE order_date >= '2019-03-16'
    GROUP BY customer
),
placed AS (
    SELECT spend,
        1 + 10 * (row_number() OVER (ORDER BY spend DESC, customer) - 1) // count(*) OVER () AS part
    FROM spends
)
SELECT CAST(part AS INTEGER) AS decile,
    count(*) AS customer_count,
    sum(spend) AS net_sales,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    CAST(sum(sum(spend)) OVER (ORDER BY part) AS DOUBLE)
        / CAST(nullif(sum(sum(spend)) OVER (), 0) AS DOUBLE) AS cumulative_share
FROM placed
GROUP BY part
