WITH trials AS (
    SELECT customer, category_medium AS trial, min(ship_date) AS started
    FROM mart_lines
    WHERE contains(category_medium, 'トライアル') AND ship_date IS NOT NULL
    GROUP BY ALL
),
outcomes AS (
    SELECT trial, started,
        bool_or(product_kbn IN ('スキンケア本品', 'メイク本品')) AS took_full_size,
        bool_or(regular_flg = '1') AS took_subscription
    FROM trials
    LEFT JOIN mart_lines AS later
        ON later.customer = trials.customer AND order_date - started BETWEEN 1 AND 90
        AND NOT contains(coalesce(category_medium, ''), 'トライアル')
    GROUP BY trials.customer, trial, started
)
SELECT trial, CAST(date_trunc('month', started) AS DATE) AS start_month,
    count(*) AS triers,
    count(*) FILTER (took_full_size) AS full_size,
    count(*) FILTER (took_subscription) AS subscribed,
    count(*) FILTER (took_full_size OR took_subscription) AS converted,
    converted / triers AS conversion_rate
FROM outcomes
GROUP BY 1, 2
