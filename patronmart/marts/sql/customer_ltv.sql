SELECT customer,
    CAST(sum(value) FILTER (ship_date <= start_date + 365) AS DOUBLE) AS one_year_ltv,
    CAST(sum(value) FILTER (ship_date <= start_date + 730) AS DOUBLE) AS two_year_ltv
FROM mart_lines
GROUP BY customer
