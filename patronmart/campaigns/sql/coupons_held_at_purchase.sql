SELECT purchases.customer, order_date,
    count(DISTINCT coupon) FILTER (starts_with(coupon_event, 'HBD')) AS birthday_held,
    count(DISTINCT coupon) FILTER (NOT starts_with(coupon_event, 'HBD')) AS other_held,
    first(coupon ORDER BY expires_dt, coupon) AS next_coupon,
    CAST(min(expires_dt) - order_date AS INTEGER) AS days_left
FROM (SELECT DISTINCT customer, order_date FROM bought) AS purchases
LEFT JOIN coupons
    ON coupons.customer = purchases.customer AND coupon_event IS NOT NULL
    AND order_date BETWEEN s_dt AND expires_dt
GROUP BY purchases.customer, order_date
