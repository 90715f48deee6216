SELECT id, order_id,
    contains(product_kbn, 'メイク') IS true AS in_make_order_times,
    (product_kbn = 'メイク本品') IS true AS in_make_product_order_time,
    contains(product_kbn, 'スキンケア') IS true AS in_skincare_order_times,
    (product_kbn = 'スキンケア本品') IS true AS in_skincare_product_order_time,
    (delivery_no > 0) IS true AS in_regular_times,
    (category_line = 'モイスチャーライン' AND contains(product_name, 'ローション')) IS true
        AS in_skin_mois_times,
    (category_line = 'モイスチャーライン' AND contains(product_name, 'セラム')) IS true
        AS in_skin_seramu_times,
    (product_name = 'マットスムースミネラルファンデーション') IS true AS in_mat_found_times,
    (product_name = 'ナイトミネラルファンデーション') IS true AS in_ground_night_times
FROM order_lines JOIN goods_work USING (goods) JOIN {trace.line_numbers} USING (id)
