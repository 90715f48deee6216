SELECT 'agg_order_customers' AS mart, DATE '2020-03-15' AS as_of,
    count(DISTINCT customer) AS row_count,
    count(DISTINCT customer) AS customer_count,
    count(DISTINCT (customer, order_date)) AS control_total
FROM mart_lines
UNION ALL
SELECT 'agg_coupon_customers', DATE '2020-03-15',
    count(*),
    count(DISTINCT customer),
    count(*) FILTER (customer IN (SELECT customer FROM wallet))
FROM customers
