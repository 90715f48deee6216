SELECT customer,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type)
        FILTER (order_date >= '2019-03-16') AS one_year_goods_type,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type) AS all_goods_type,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name)
        FILTER (order_date >= '2019-03-16') AS one_year_product_name,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name) AS all_product_name,
    string_agg(DISTINCT goods, ',' ORDER BY goods)
        FILTER (order_date >= '2019-03-16') AS one_year_goods,
    string_agg(DISTINCT goods, ',' ORDER BY goods) AS all_goods,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line)
        FILTER (order_date >= '2019-03-16') AS one_year_goods_line,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line) AS all_goods_line
FROM mart_lines
GROUP BY customer
