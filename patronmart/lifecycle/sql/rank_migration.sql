WITH month_ends AS (
    SELECT DISTINCT last_day(calendar_date) AS month_end
    FROM calendar
    WHERE calendar_date BETWEEN '2019-03-01' AND '2020-02-29'
),
ranks AS (
    SELECT month_end,
        'F' || least(count(DISTINCT order_date) FILTER (last_day(order_date) < month_end), 4)
            AS from_rank,
        'F' || least(count(DISTINCT order_date), 4) AS to_rank
    FROM mart_lines JOIN month_ends ON order_date <= month_end
    GROUP BY month_end, customer
)
SELECT *, count(*) AS customer_count FROM ranks GROUP BY ALL
