SELECT customer,
    min(age) FILTER (contains(product_kbn, 'スキンケア')) AS days_from_last_skincare,
    min(age) FILTER (contains(product_kbn, 'メイク')) AS days_from_last_make,
    count(*) FILTER (contains(product_kbn, 'スキンケア') AND age <= 120) > 0 AS skincare_active,
    count(*) FILTER (contains(product_kbn, 'メイク') AND age <= 180) > 0 AS make_active,
    min(age) AS days_from_last_purchase
FROM (SELECT *, CAST(DATE '2020-03-15' - ship_date AS INTEGER) AS age FROM mart_lines)
GROUP BY customer
