SELECT DISTINCT
    DATE '2020-03-15' AS date, CAST(2020 AS DOUBLE) AS year, CAST(3 AS DOUBLE) AS month, customer
FROM mart_lines
