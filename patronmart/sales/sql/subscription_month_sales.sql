SELECT ship_month,
    CASE
        WHEN regular_contract_date IS NULL THEN 'no_contract'
        WHEN ship_dt < regular_contract_date + INTERVAL 21 DAY THEN 'first'
        ELSE 'continuing'
    END AS stage,
    count(DISTINCT regular_sales) AS contracts,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(value), 0) AS net_sales
FROM sold LEFT JOIN subscriptions USING (regular_sales)
WHERE regular_sales IS NOT NULL AND ship_dt IS NOT NULL
GROUP BY 1, 2
