SELECT id, order_dt, order_date, ship_dt, ship_date FROM priced
