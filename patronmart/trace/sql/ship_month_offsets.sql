SELECT id, ship_date,
    CAST(date_diff('month', DATE '2020-03-01', ship_month) AS INTEGER) AS months_ahead
FROM priced
