WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, goods FROM sold WHERE order_id NOT NULL AND goods NOT NULL
),
threshold AS (SELECT greatest(5, ceil(count(DISTINCT order_id) / 2000)) FROM held),
occurrences AS (
    SELECT order_id, [goods] AS items FROM held
    UNION ALL
    SELECT order_id, list_append(items, goods) AS grown
    FROM occurrences JOIN held USING (order_id)
    WHERE goods > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT * FROM threshold)
),
frequent AS (
    SELECT items, count(*) AS basket_count FROM occurrences WHERE len(items) > 1 GROUP BY items
)
SELECT array_to_string(items, ',') AS goods_set,
    CAST(len(items) AS INTEGER) AS set_size,
    basket_count,
    NOT EXISTS (
        SELECT 1 FROM frequent AS wider
        WHERE len(wider.items) > len(frequent.items) AND list_has_all(wider.items, frequent.items)
    ) AS maximal
FROM frequent
