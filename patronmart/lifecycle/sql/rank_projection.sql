WITH RECURSIVE month_ends AS (
    SELECT DISTINCT last_day(calendar_date) AS month_end
    FROM calendar
    WHERE calendar_date BETWEEN '2019-02-01' AND '2020-02-29'
),
states AS (
    SELECT f_rank, unnest([false, true]) AS active
    FROM (SELECT unnest(['F1', 'F2', 'F3', 'F4']) AS f_rank)
),
standings AS (
    SELECT customer, month_end,
        'F' || least(count(DISTINCT order_date), 4) AS f_rank,
        month_end - max(order_date) <= 120 AS active
    FROM bought JOIN month_ends ON order_date <= month_end
    GROUP BY customer, month_end
),
seen AS (
    SELECT a.f_rank, a.active, b.f_rank AS to_rank, b.active AS to_active,
        count(*) / sum(count(*)) OVER (PARTITION BY a.f_rank, a.active) AS chance
    FROM standings AS a
    JOIN standings AS b ON a.customer = b.customer AND last_day(a.month_end + 1) = b.month_end
    GROUP BY 1, 2, 3, 4
),
projected AS (
    SELECT 0 AS months_ahead, f_rank, active, CAST(count(*) AS DOUBLE) AS expected
    FROM standings
    WHERE month_end = '2020-02-29'
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_rank, f_rank), coalesce(to_active, active),
        sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN seen USING (f_rank, active)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT months_ahead, f_rank, active, coalesce(expected, 0) AS expected_customers
FROM (SELECT CAST(unnest(range(13)) AS INTEGER) AS months_ahead, * FROM states)
LEFT JOIN projected USING (months_ahead, f_rank, active)
