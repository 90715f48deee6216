SELECT order_id, customer, order_dt, subtotal, point_out, total,
    count(*) OVER whole AS line_count,
    count(*) FILTER (coalesce(cancel_dt, return_dt) IS NULL) OVER whole AS live_lines,
    sum(coalesce(amt, 0)) OVER whole AS line_amount,
    CASE
        WHEN count(*) OVER alike < count(*) OVER whole THEN 'conflicting'
        WHEN subtotal IS NULL OR count(amt) OVER whole < count(*) OVER whole THEN 'incomplete'
        WHEN abs(sum(amt) OVER whole - subtotal) >= 1 THEN 'unbalanced'
        ELSE 'ok'
    END AS finding
FROM order_lines
WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id),
    alike AS (PARTITION BY order_id, customer, order_dt, subtotal, point_out, total)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
