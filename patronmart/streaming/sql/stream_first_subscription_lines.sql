SELECT id, regular_sales, ship_dt, regular_contract_date,
    if(ship_dt < regular_contract_date + INTERVAL 21 DAY, 1, NULL) AS first_regular_flg
FROM sold LEFT JOIN subscriptions USING (regular_sales)
WHERE regular_sales IS NOT NULL
