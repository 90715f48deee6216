SELECT order_month, tax_percent,
    count(*) AS line_count,
    sum(CAST(price AS DECIMAL(28, 2)) * qty) AS gross,
    sum(value) AS net_sales,
    gross - net_sales AS tax
FROM sold
WHERE value IS NOT NULL
GROUP BY order_month, tax_percent
