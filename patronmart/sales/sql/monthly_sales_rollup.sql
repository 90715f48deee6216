SELECT CAST(grouping(ship_month) + grouping(goods_type) AS INTEGER) AS total_level,
    ship_month, goods_type,
    coalesce(sum(value), 0) AS net_sales,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer) AS buyers
FROM mart_lines
WHERE ship_dt IS NOT NULL
GROUP BY ROLLUP (ship_month, goods_type)
HAVING count(*) > 0
