SELECT customer,
    CAST(sum(value) FILTER (ship_date BETWEEN '2020-03-15' AND '2021-03-15') AS DOUBLE)
        AS total_in_a_year
FROM mart_lines
GROUP BY customer
