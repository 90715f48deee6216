SELECT id, order_date, price, tax_percent, net_price FROM priced
