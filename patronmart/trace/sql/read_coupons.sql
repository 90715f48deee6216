SELECT * FROM coupons
