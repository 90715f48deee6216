SELECT id, goods, category_medium, regular_flg, product_kbn, goods_type
FROM order_lines JOIN typed_goods USING (goods)
