WITH gaps AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer, goods ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer, goods, order_date FROM bought WHERE goods IS NOT NULL)
),
rhythms AS (
    SELECT customer, goods,
        count(*) AS purchase_days,
        max(order_date) AS last_order_date,
        CAST(quantile_disc(gap, 0.5) AS INTEGER) AS cycle_days
    FROM gaps
    GROUP BY customer, goods
)
SELECT *, last_order_date + cycle_days AS due_date
FROM rhythms ANTI JOIN (SELECT * FROM live WHERE order_date > '2020-03-15') USING (customer, goods)
WHERE due_date BETWEEN '2020-03-15' AND '2020-04-14'
