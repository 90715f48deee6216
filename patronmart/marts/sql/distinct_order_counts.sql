SELECT customer,
    count(DISTINCT order_id) FILTER (contains(product_kbn, 'メイク')) AS make_order_times,
    count(DISTINCT order_id) FILTER (product_kbn = 'メイク本品') AS make_product_order_time,
    count(DISTINCT order_id) FILTER (contains(product_kbn, 'スキンケア')) AS skincare_order_times,
    count(DISTINCT order_id) FILTER (product_kbn = 'スキンケア本品') AS skincare_product_order_time,
    count(DISTINCT order_id) FILTER (
        regexp_full_match(regular, ' *\+?[0-9]+(\.[0-9]+)? *') AND regexp_matches(regular, '[1-9]')
    ) AS regular_times,
    count(DISTINCT order_id) FILTER (
        category_line = 'モイスチャーライン' AND contains(product_name, 'ローション')
    ) AS skin_mois_times,
    count(DISTINCT order_id) FILTER (
        category_line = 'モイスチャーライン' AND contains(product_name, 'セラム')
    ) AS skin_seramu_times,
    count(DISTINCT order_id) FILTER (product_name = 'マットスムースミネラルファンデーション') AS mat_found_times,
    count(DISTINCT order_id) FILTER (product_name = 'ナイトミネラルファンデーション') AS ground_night_times
FROM mart_lines
GROUP BY customer
