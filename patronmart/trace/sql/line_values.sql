SELECT id, net_price, qty, CAST(value AS DECIMAL(38, 2)) AS value FROM priced
