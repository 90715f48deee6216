SELECT *,
    row_number() OVER (
        PARTITION BY customer ORDER BY expires_dt, coupon, coupon_event_name, s_dt, used
    ) AS row_no
FROM {trace.unexpired_coupons}
WHERE kind = 'birthday'
