WITH lines AS (
    SELECT customer, order_date,
        order_date < '2020-03-15' AND coalesce(created_at < '2020-03-15', true)
            AND coalesce(least(cancel_dt, return_dt) >= '2020-03-15', true) AS earlier,
        order_date <= '2020-03-15' AND coalesce(cancel_dt, return_dt) IS NULL AS later,
        if(contains(product_kbn, 'スキンケア'), ship_date + 120, NULL) AS skincare_until,
        if(contains(product_kbn, 'メイク'), ship_date + 180, NULL) AS make_until
    FROM priced JOIN goods_work USING (goods)
    WHERE customer IN (SELECT customer FROM customers)
)
SELECT customer,
    'F' || least(count(DISTINCT order_date) FILTER (earlier), 4) AS old_f_rank,
    'F' || least(count(DISTINCT order_date) FILTER (later), 4) AS new_f_rank,
    count(*) FILTER (earlier AND skincare_until >= '2020-03-14') > 0 AS old_skincare_active,
    count(*) FILTER (later AND skincare_until >= '2020-03-15') > 0 AS new_skincare_active,
    count(*) FILTER (earlier AND make_until >= '2020-03-14') > 0 AS old_make_active,
    count(*) FILTER (later AND make_until >= '2020-03-15') > 0 AS new_make_active
FROM lines
GROUP BY customer
HAVING old_f_rank <> new_f_rank OR old_skincare_active <> new_skincare_active
    OR old_make_active <> new_make_active
