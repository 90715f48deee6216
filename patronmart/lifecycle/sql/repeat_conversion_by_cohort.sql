WITH gaps AS (
    SELECT CAST(row_number() OVER in_order AS INTEGER) AS purchase_no,
        order_month AS cohort_month,
        lead(order_date) OVER in_order - order_date AS gap
    FROM (SELECT DISTINCT customer, order_date, order_month FROM bought)
    WINDOW in_order AS (PARTITION BY customer ORDER BY order_date)
)
SELECT purchase_no, cohort_month,
    count(*) AS customer_count,
    count(gap) AS converted,
    count(*) FILTER (gap <= 30) AS within_30,
    count(*) FILTER (gap <= 90) AS within_90,
    count(*) FILTER (gap <= 180) AS within_180,
    median(gap) AS median_days
FROM gaps
WHERE purchase_no <= 3
GROUP BY purchase_no, cohort_month
