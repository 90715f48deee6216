WITH entries AS (
    SELECT customer, source AS entry_source, order_date AS entry_date
    FROM bought
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY order_dt, id) = 1
),
first_years AS (
    SELECT entry_source, entry_date,
        CAST(coalesce(sum(value), 0) AS DOUBLE) AS worth,
        count(DISTINCT order_date) AS purchase_days
    FROM entries JOIN bought USING (customer)
    WHERE entry_date < '2019-03-17' AND order_date <= entry_date + 365
    GROUP BY customer, entry_source, entry_date
)
SELECT entry_source AS source, CAST(year(entry_date) AS INTEGER) AS entry_year,
    count(*) AS customer_count,
    count(*) FILTER (purchase_days >= 2) AS repeaters,
    avg(worth) AS mean_value,
    median(worth) AS median_value
FROM first_years
GROUP BY 1, 2
