SELECT id, customer, order_date, order_rank FROM mart_lines
