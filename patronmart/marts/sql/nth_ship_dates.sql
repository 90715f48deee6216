SELECT customer,
    min(ship_date) AS first_ship_date,
    min(ship_date) FILTER (order_rank = 2) AS second_ship_date,
    min(ship_date) FILTER (order_rank = 3) AS third_ship_date,
    min(ship_date) FILTER (order_rank = 4) AS forth_ship_date,
    max(ship_date) AS last_ship_date
FROM mart_lines
GROUP BY customer
