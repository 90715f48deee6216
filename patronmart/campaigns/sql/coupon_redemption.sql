WITH matches AS (
    SELECT coupon_event, coupon, id, order_id, value
    FROM coupons JOIN bought USING (customer, coupon_event)
    WHERE order_date BETWEEN s_dt AND expires_dt
),
campaigns AS (
    SELECT coupon_event AS campaign,
        count(DISTINCT coupon) AS issued,
        count(DISTINCT coupon) FILTER (used) AS marked_used
    FROM coupons
    WHERE coupon_event IS NOT NULL
    GROUP BY coupon_event
)
SELECT campaign AS coupon_event, issued, marked_used,
    (SELECT count(DISTINCT coupon) FROM matches WHERE matches.coupon_event = campaign) AS redeemed,
    (SELECT count(DISTINCT order_id) FROM matches WHERE matches.coupon_event = campaign)
        AS order_count,
    (
        SELECT coalesce(sum(value), 0)
        FROM (SELECT DISTINCT id, value FROM matches WHERE matches.coupon_event = campaign)
    ) AS net_sales
FROM campaigns
