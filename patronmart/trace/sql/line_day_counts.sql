SELECT id, customer, order_date, max_order_rank FROM sold JOIN live_day_counts USING (customer)
