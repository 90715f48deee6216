WITH RECURSIVE links AS (
    SELECT a.customer AS here, b.customer AS there
    FROM customers AS a JOIN customers AS b USING (guid)
    WHERE guid <> ''
    UNION
    SELECT a.customer, b.customer
    FROM customers AS a JOIN customers AS b USING (line_id)
    WHERE line_id <> ''
),
reach AS (
    SELECT customer, customer AS member FROM customers
    UNION
    SELECT customer, there FROM reach JOIN links ON member = here
)
SELECT reach.customer,
    min(member) AS group_customer,
    count(DISTINCT member) AS group_size,
    count(DISTINCT order_date) AS group_order_times
FROM reach LEFT JOIN bought ON member = bought.customer
GROUP BY reach.customer
