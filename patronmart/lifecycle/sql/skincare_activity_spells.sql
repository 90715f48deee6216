WITH shipments AS (
    SELECT DISTINCT customer, ship_date
    FROM mart_lines
    WHERE contains(product_kbn, 'スキンケア') AND ship_date <= '2020-03-15'
),
gaps AS (
    SELECT *, ship_date - lag(ship_date) OVER (PARTITION BY customer ORDER BY ship_date) AS gap
    FROM shipments
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (gap > 121) OVER (PARTITION BY customer ORDER BY ship_date) AS spell_no
    FROM gaps
)
SELECT customer, spell_no,
    min(ship_date) AS start_date,
    max(ship_date) + 120 AS end_date,
    count(*) AS ship_days,
    CAST(max(gap - 121) FILTER (gap > 121) AS INTEGER) AS idle_days
FROM numbered
GROUP BY customer, spell_no
