SELECT calendar_date,
    count(id) AS open_lines,
    count(DISTINCT order_id) AS open_orders,
    coalesce(sum(value), 0) AS open_value
FROM calendar
LEFT JOIN sold
    ON order_date <= calendar_date AND calendar_date < coalesce(ship_date, DATE '9999-12-31')
GROUP BY calendar_date
