WITH offers AS (
    SELECT category_line, goods AS offer_goods
    FROM mart_lines
    WHERE contains(product_name, 'セラム')
    GROUP BY category_line, goods
    QUALIFY row_number() OVER (
        PARTITION BY category_line ORDER BY count(DISTINCT customer) DESC, goods
    ) = 1
)
SELECT customer, category_line,
    count(DISTINCT order_id) FILTER (contains(product_name, 'ローション')) AS lotion_orders,
    max(order_date) FILTER (contains(product_name, 'ローション')) AS last_lotion_date,
    offer_goods
FROM mart_lines LEFT JOIN offers USING (category_line)
WHERE category_line IS NOT NULL
GROUP BY customer, category_line, offer_goods
HAVING lotion_orders >= 2 AND count(*) FILTER (contains(product_name, 'セラム')) = 0
