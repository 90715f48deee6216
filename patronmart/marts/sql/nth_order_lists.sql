SELECT customer,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type)
        FILTER (order_rank = 1) AS first_goods_type,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type)
        FILTER (order_rank = 2) AS second_goods_type,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type)
        FILTER (order_rank = 3) AS third_goods_type,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name)
        FILTER (order_rank = 1) AS first_product_name,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name)
        FILTER (order_rank = 2) AS second_product_name,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name)
        FILTER (order_rank = 3) AS third_product_name,
    string_agg(DISTINCT goods, ',' ORDER BY goods)
        FILTER (order_rank = 1) AS first_goods,
    string_agg(DISTINCT goods, ',' ORDER BY goods)
        FILTER (order_rank = 2) AS second_goods,
    string_agg(DISTINCT goods, ',' ORDER BY goods)
        FILTER (order_rank = 3) AS third_goods,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line)
        FILTER (order_rank = 1) AS first_goods_line,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line)
        FILTER (order_rank = 2) AS second_goods_line,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line)
        FILTER (order_rank = 3) AS third_goods_line
FROM mart_lines
GROUP BY customer
