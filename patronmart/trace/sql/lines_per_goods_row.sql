SELECT id, goods, product_name, product_kbn, category_line FROM sold JOIN goods_work USING (goods)
