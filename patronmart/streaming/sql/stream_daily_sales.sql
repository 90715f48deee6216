SELECT order_date, goods_type, count(*) AS line_count, coalesce(sum(value), 0) AS net_sales
FROM mart_lines
GROUP BY order_date, goods_type
