SELECT customer,
    max(coupon) FILTER (kind = 'birthday' AND row_no = 1) AS hb_coupon,
    max(expires_dt) FILTER (kind = 'birthday' AND row_no = 1) AS hb_coupon_expires_dt,
    max(coupon) FILTER (kind = 'other' AND row_no = 1) AS coupon_1,
    max(expires_dt) FILTER (kind = 'other' AND row_no = 1) AS coupon_expires_dt_1,
    max(coupon) FILTER (kind = 'other' AND row_no = 2) AS coupon_2,
    max(expires_dt) FILTER (kind = 'other' AND row_no = 2) AS coupon_expires_dt_2
FROM {campaigns.valid_coupon_ranks}
GROUP BY customer
