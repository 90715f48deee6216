WITH contracts AS (
    SELECT CAST(date_trunc('quarter', regular_contract_date) AS DATE) AS cohort_quarter,
        count(DISTINCT order_date) AS deliveries,
        DATE '2020-03-15' - max(order_date) > 120 AS has_ended
    FROM sold JOIN subscriptions USING (regular_sales)
    WHERE regular_contract_date IS NOT NULL
    GROUP BY regular_sales, regular_contract_date
),
steps AS (
    SELECT cohort_quarter, CAST(step AS INTEGER) AS delivery_no,
        count(*) AS at_risk,
        count(*) FILTER (has_ended AND step = deliveries) AS ended
    FROM (SELECT *, unnest(generate_series(1, deliveries)) AS step FROM contracts)
    GROUP BY 1, 2
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY cohort_quarter ORDER BY delivery_no) AS survival
FROM steps
