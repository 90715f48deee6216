SELECT id, customer, order_id, goods, order_date, ship_date,
    CAST(qty AS DOUBLE) AS qty,
    net_price AS price,
    goods_type, order_rank, max_order_rank,
    start_date AS first_ship_date,
    regular_contract_date,
    if(ship_dt < regular_contract_date + INTERVAL 21 DAY, 1, NULL) AS first_regular_flg
FROM mart_lines
JOIN live_day_counts USING (customer)
LEFT JOIN subscriptions USING (regular_sales)
