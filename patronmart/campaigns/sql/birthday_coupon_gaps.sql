WITH birthdays AS (
    SELECT customer, make_date(2020, month(max(birth)), day(max(birth))) AS birthday
    FROM customers
    GROUP BY customer
)
SELECT customer, birthday,
    count(DISTINCT coupon) AS past_coupons,
    max(expires_dt) AS last_expires_dt
FROM birthdays
LEFT JOIN (SELECT * FROM coupons WHERE starts_with(coupon_event, 'HBD')) USING (customer)
WHERE birthday BETWEEN '2020-03-15' AND '2020-04-30'
GROUP BY customer, birthday
HAVING count(*) FILTER (expires_dt >= birthday) = 0
