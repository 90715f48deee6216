WITH chart AS (
    SELECT order_month, category_medium,
        row_number() OVER (
            PARTITION BY order_month, category_medium ORDER BY coalesce(sum(value), 0) DESC, goods
        ) AS place,
        goods,
        coalesce(sum(value), 0) AS net_sales,
        count(DISTINCT customer) AS buyers
    FROM sold JOIN (SELECT DISTINCT goods, category_medium FROM goods_work) USING (goods)
    WHERE category_medium IS NOT NULL
    GROUP BY order_month, category_medium, goods
)
SELECT chart.*, earlier.place AS previous_place
FROM chart
LEFT JOIN chart AS earlier
    ON earlier.goods = chart.goods AND earlier.category_medium = chart.category_medium
    AND earlier.order_month + INTERVAL 1 MONTH = chart.order_month
WHERE chart.place <= 10
