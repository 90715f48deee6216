WITH kinds (kind, word, lasts) AS (VALUES ('skincare', 'スキンケア', 120), ('make', 'メイク', 180)),
active_days AS (
    SELECT DISTINCT kind, customer,
        ship_date + CAST(unnest(generate_series(0, lasts)) AS INTEGER) AS calendar_date
    FROM mart_lines JOIN kinds ON contains(product_kbn, word)
),
compared AS (
    SELECT kind, calendar_date, today, yesterday
    FROM (SELECT *, true AS today FROM active_days)
    FULL JOIN (
        SELECT kind, customer, calendar_date + 1 AS calendar_date, true AS yesterday
        FROM active_days
    ) USING (kind, customer, calendar_date)
)
SELECT kind, calendar_date,
    count(today) AS active,
    count(today) FILTER (yesterday IS NULL) AS gained,
    count(yesterday) FILTER (today IS NULL) AS lost
FROM (SELECT unnest(['skincare', 'make']) AS kind, calendar_date FROM calendar)
LEFT JOIN compared USING (kind, calendar_date)
GROUP BY kind, calendar_date
