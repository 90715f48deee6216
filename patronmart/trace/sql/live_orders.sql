SELECT id, order_id, customer, regular_sales, order_dt, ship_dt, cancel_dt, return_dt,
    goods, qty, price, regular
FROM live
