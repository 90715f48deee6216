WITH latest AS (
    SELECT customer AS code, goods, CAST(DATE '2020-03-15' - ship_date AS INTEGER) AS idle
    FROM mart_lines
    WHERE contains(product_kbn, 'スキンケア')
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY ship_date DESC NULLS LAST, goods) = 1
)
SELECT code AS customer,
    (SELECT min(c.line_id) FROM customers AS c WHERE c.customer = code AND c.line_id <> '')
        AS line_id,
    idle AS days_from_last_skincare,
    goods AS last_goods,
    (SELECT min(expires_dt) FROM wallet WHERE wallet.customer = code AND used IS NOT true)
        AS coupon_expires_dt
FROM latest
WHERE idle BETWEEN 121 AND 365
    AND code IN (SELECT c.customer FROM customers AS c WHERE c.line_id <> '')
    AND NOT EXISTS (SELECT 1 FROM live WHERE live.customer = code AND order_date > '2020-03-15')
