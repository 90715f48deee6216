SELECT order_lines.* REPLACE (base.qty AS qty, base.price AS price, CAST(amt AS DOUBLE) AS amt),
    typed_goods.* EXCLUDE (goods),
    order_date, ship_date, order_rank, max_order_rank, first_ship_date,
    regular_contract_date, first_regular_flg
FROM order_lines
JOIN (SELECT DISTINCT * EXCLUDE (customer, goods, goods_type) FROM {marts.order_base}) AS base
    USING (id)
JOIN (SELECT customer FROM customers) USING (customer)
JOIN typed_goods USING (goods)
