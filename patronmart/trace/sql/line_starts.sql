SELECT id, customer, order_date, ship_date, start_date AS first_ship_date FROM mart_lines
