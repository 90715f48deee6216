SELECT id, order_id, customer, goods, regular_sales, order_dt, ship_dt, cancel_dt, return_dt,
    qty, price, status, updated_at,
    CASE
        WHEN id NOT IN (SELECT id FROM order_lines) THEN 'inserted'
        WHEN update_seq IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_seq DESC NULLS LAST
) = 1
