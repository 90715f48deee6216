WITH march AS (
    SELECT *, CAST(if(ship_month = DATE '2020-03-01', value, NULL) AS DOUBLE) AS yen
    FROM mart_lines LEFT JOIN subscriptions USING (regular_sales)
)
SELECT customer,
    sum(yen) AS total_in_a_month,
    sum(yen) FILTER (
        regexp_matches(goods_type, 'スキンケア|定期|モイスチャー|バイタライジング|バランシング')
    ) AS total_in_a_month_skincare,
    sum(yen) FILTER (contains(goods_type, 'メイク')) AS total_in_a_month_make,
    sum(yen) FILTER (contains(goods_type, 'ポイントメイク')) AS total_in_a_month_point_make,
    sum(yen) FILTER (contains(goods_type, 'ベースメイク')) AS total_in_a_month_base_make,
    sum(yen) FILTER (contains(goods_type, '定期')) AS total_in_a_month_regular,
    sum(yen) FILTER (
        contains(goods_type, '定期') AND ship_dt < regular_contract_date + INTERVAL 21 DAY
    ) AS total_in_a_month_first_regular,
    count(DISTINCT order_id) FILTER (ship_month = DATE '2020-03-01') AS order_count_in_a_month
FROM march
GROUP BY customer
