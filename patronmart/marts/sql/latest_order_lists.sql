SELECT customer,
    string_agg(DISTINCT goods_type, ',' ORDER BY goods_type)
        FILTER (order_rank = max_order_rank) AS latest_goods_type,
    string_agg(DISTINCT product_name, ',' ORDER BY product_name)
        FILTER (order_rank = max_order_rank) AS latest_product_name,
    string_agg(DISTINCT goods, ',' ORDER BY goods)
        FILTER (order_rank = max_order_rank) AS latest_goods,
    string_agg(DISTINCT category_line, ',' ORDER BY category_line)
        FILTER (order_rank = max_order_rank) AS latest_goods_line
FROM mart_lines JOIN live_day_counts USING (customer)
GROUP BY customer
