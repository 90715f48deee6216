SELECT * FROM subscriptions WHERE regular_sales IS NOT NULL AND regular_contract_date IS NOT NULL
