SELECT customer, kind,
    row_number() OVER (PARTITION BY customer, kind ORDER BY expires_dt, coupon, coupon_event)
        AS row_no,
    coupon, coupon_event, expires_dt,
    CAST(expires_dt - DATE '2020-03-15' AS INTEGER) AS days_left
FROM wallet
