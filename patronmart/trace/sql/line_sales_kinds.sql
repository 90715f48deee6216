SELECT id, goods_type,
    regexp_matches(goods_type, 'スキンケア|定期|モイスチャー|バイタライジング|バランシング') IS true AS is_skincare,
    contains(goods_type, 'メイク') IS true AS is_make,
    contains(goods_type, 'ポイントメイク') IS true AS is_point_make,
    contains(goods_type, 'ベースメイク') IS true AS is_base_make,
    contains(goods_type, '定期') IS true AS is_regular
FROM order_lines JOIN typed_goods USING (goods)
