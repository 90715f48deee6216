WITH lines AS (SELECT *, min(order_month) OVER (PARTITION BY customer) AS cohort_month FROM bought),
grid AS (
    SELECT cohort_month, count(DISTINCT customer) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2020-03-01'))) AS step
    FROM lines
    GROUP BY cohort_month
),
months AS (
    SELECT cohort_month, CAST(step AS INTEGER) AS month_no, cohort_size,
        count(DISTINCT customer) AS buyers,
        coalesce(sum(value), 0) AS net_sales
    FROM grid
    LEFT JOIN (SELECT *, date_diff('month', cohort_month, order_month) AS step FROM lines)
        USING (cohort_month, step)
    GROUP BY 1, 2, 3
)
SELECT *,
    buyers / cohort_size AS retention,
    CAST(sum(net_sales) OVER (PARTITION BY cohort_month ORDER BY month_no) AS DOUBLE) / cohort_size
        AS value_per_customer
FROM months
