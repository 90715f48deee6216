WITH troubles AS (
    SELECT customer, trim(unnest(string_split(skin_trouble, ',')), ' ') AS trouble FROM customers
),
triples AS (
    SELECT DISTINCT customer, trouble, category_line
    FROM troubles JOIN mart_lines USING (customer)
    WHERE trouble <> '' AND category_line IS NOT NULL
),
sized AS (
    SELECT *,
        count(DISTINCT customer) OVER () AS everyone,
        count(DISTINCT customer) OVER (PARTITION BY trouble) AS with_trouble,
        count(DISTINCT customer) OVER (PARTITION BY category_line) AS with_line
    FROM triples
)
SELECT trouble, category_line,
    count(*) AS customer_count,
    count(*) / with_trouble AS share,
    count(*) * everyone / (with_trouble * with_line) AS lift
FROM sized
GROUP BY trouble, category_line, everyone, with_trouble, with_line
