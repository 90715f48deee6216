WITH measures AS (
    SELECT customer,
        CAST(DATE '2020-03-15' - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_date) AS frequency,
        coalesce(sum(value), 0) AS spend
    FROM bought
    GROUP BY customer
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
        AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM measures
