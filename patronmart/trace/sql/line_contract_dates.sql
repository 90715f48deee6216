SELECT id, regular_sales, regular_contract_date
FROM sold LEFT JOIN subscriptions USING (regular_sales)
