WITH priced AS (
    SELECT *, CAST(net_price AS DECIMAL(28, 2)) * qty AS value
    FROM (
        SELECT *,
            if(tax_percent = 0, price,
               CAST(round(price * 100 / (100 + tax_percent)) AS DECIMAL(18, 2))) AS net_price
        FROM (
            SELECT *,
                CAST(order_dt AS DATE) AS order_date,
                CAST(date_trunc('month', order_dt) AS DATE) AS order_month,
                CAST(ship_dt AS DATE) AS ship_date,
                CAST(date_trunc('month', ship_dt) AS DATE) AS ship_month,
                if(order_dt >= '2019-10-01', 10, if(order_dt >= '2019-01-21', 8, 0)) AS tax_percent
            FROM order_lines
        )
    )
),
live AS (SELECT * FROM priced WHERE coalesce(cancel_dt, return_dt) IS NULL),
sold AS (SELECT * FROM live WHERE order_date <= DATE '2020-03-15'),
bought AS (SELECT * FROM sold WHERE customer IS NOT NULL),
typed_goods AS (
    SELECT *,
        CASE
            WHEN contains(category_medium, 'トライアル') THEN category_medium
            WHEN regular_flg = '1' THEN product_kbn || '定期'
            WHEN product_kbn = 'サンプル' THEN product_kbn
            WHEN category_medium IN ('ファンデーション', '下地・コンシーラー', '仕上げ') THEN 'ベースメイク本品'
            WHEN category_medium IN ('アイメイク', 'チーク', 'ツール', 'リップ') THEN 'ポイントメイク本品'
            ELSE product_kbn
        END AS goods_type
    FROM goods_work
),
mart_lines AS (
    SELECT *,
        dense_rank() OVER so_far AS order_rank,
        min(ship_date) OVER so_far AS start_date
    FROM sold
    JOIN (SELECT customer FROM customers) USING (customer)
    JOIN typed_goods USING (goods)
    WINDOW so_far AS (PARTITION BY customer ORDER BY order_date)
),
live_day_counts AS (
    SELECT customer, count(DISTINCT order_date) AS max_order_rank FROM live GROUP BY ALL
),
subscriptions AS (
    SELECT regular_sales, min(create_dt) AS regular_contract_date FROM regulars GROUP BY ALL
),
wallet AS (
    SELECT *, if(starts_with(coupon_event, 'HBD'), 'birthday', 'other') AS kind
    FROM coupons
    WHERE customer IS NOT NULL AND coupon_event IS NOT NULL AND expires_dt >= DATE '2020-03-15'
),
calendar AS (
    SELECT CAST(generate_series AS DATE) AS calendar_date
    FROM generate_series(DATE '2017-01-01', DATE '2020-03-15', INTERVAL 1 DAY)
)
