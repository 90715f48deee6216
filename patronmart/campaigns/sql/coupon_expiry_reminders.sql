SELECT line_id,
    count(DISTINCT coupon) AS coupon_count,
    string_agg(DISTINCT coupon, ',' ORDER BY coupon) AS coupon_list,
    min(wallet.expires_dt) AS first_expires_dt
FROM wallet JOIN customers USING (customer)
WHERE wallet.expires_dt <= '2020-03-22' AND (s_dt IS NULL OR s_dt <= '2020-03-15')
    AND coupon NOT IN (SELECT coupon FROM coupons WHERE used)
    AND line_id <> ''
GROUP BY line_id
