SELECT id, regular_contract_date, ship_dt, day(ship_dt - regular_contract_date) AS whole_days
FROM order_lines LEFT JOIN subscriptions USING (regular_sales)
WHERE regular_sales IS NOT NULL
