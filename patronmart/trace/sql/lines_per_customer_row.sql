SELECT id, order_id, customer, guid FROM sold JOIN customers USING (customer)
