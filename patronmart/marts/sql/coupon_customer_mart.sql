WITH queues AS (
    SELECT customer,
        list(shown ORDER BY expires_dt, coupon, coupon_event_name, s_dt, used)
            FILTER (kind = 'birthday') AS birthday,
        list(shown ORDER BY expires_dt, coupon, coupon_event_name, s_dt, used)
            FILTER (kind = 'other') AS other
    FROM (SELECT *, struct_pack(coupon_event_name, s_dt, expires_dt, used) AS shown FROM wallet)
    GROUP BY customer
)
SELECT guid, customer, line_id, birth, skin_type, skin_trouble, point, expires_dt,
    birthday[1].coupon_event_name AS hb_coupon_event_name,
    birthday[1].s_dt AS hb_coupon_s_dt,
    birthday[1].expires_dt AS hb_coupon_expires_dt,
    birthday[1].used AS hb_coupon_used,
    other[1].coupon_event_name AS coupon_event_name_1,
    other[1].s_dt AS coupon_s_dt_1,
    other[1].expires_dt AS coupon_expires_dt_1,
    other[1].used AS coupon_used_1,
    other[2].coupon_event_name AS coupon_event_name_2,
    other[2].s_dt AS coupon_s_dt_2,
    other[2].expires_dt AS coupon_expires_dt_2,
    other[2].used AS coupon_used_2
FROM customers LEFT JOIN queues USING (customer)
