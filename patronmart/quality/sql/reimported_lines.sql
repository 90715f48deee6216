SELECT id, customer,
    first_value(id) OVER (
        PARTITION BY sales, detail ORDER BY updated_at DESC NULLS LAST, id DESC
    ) AS kept_id,
    count(*) OVER (PARTITION BY sales, detail) AS copies,
    CAST(CAST(price AS DECIMAL(28, 2)) * qty AS DECIMAL(38, 2)) AS gross
FROM order_lines
WHERE sales IS NOT NULL AND detail IS NOT NULL
QUALIFY id <> kept_id
