SELECT customer, purchase_day AS order_date,
    coalesce(sum(value) FILTER (age = 0), 0) AS day_spend,
    coalesce(sum(value) FILTER (age <= 365), 0) AS year_spend,
    count(DISTINCT age) FILTER (age <= 365) AS year_days,
    count(DISTINCT goods) FILTER (age <= 365) AS year_goods,
    CAST(min(age) FILTER (age > 0) AS INTEGER) AS days_since_previous
FROM (
    SELECT customer, purchase_day, goods, value, purchase_day - order_date AS age
    FROM (SELECT DISTINCT customer, order_date AS purchase_day FROM bought)
    JOIN bought USING (customer)
)
WHERE age >= 0
GROUP BY customer, purchase_day
