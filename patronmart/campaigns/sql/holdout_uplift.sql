WITH members AS (
    SELECT customer, coupon_event, true AS holds, min(s_dt) AS day FROM coupons GROUP BY ALL
    UNION ALL
    SELECT customer, coupon_event, false, min(s_dt)
    FROM coupon_holdouts ANTI JOIN coupons USING (customer, coupon_event)
    GROUP BY ALL
),
observed AS (
    SELECT rtrim(members.coupon_event, '0123456789') AS campaign, holds,
        day - coalesce(max(order_date) FILTER (order_date < day), min(registered_dt)) AS recency,
        count(DISTINCT order_date) FILTER (order_date < day) AS frequency,
        if(day + 29 <= '2020-03-15',
           count(DISTINCT order_date) FILTER (order_date - day BETWEEN 0 AND 29), NULL) AS purchases
    FROM members LEFT JOIN bought USING (customer) LEFT JOIN registrations USING (customer)
    WHERE customer IS NOT NULL AND members.coupon_event IS NOT NULL
    GROUP BY customer, members.coupon_event, holds, day
),
cells AS (
    SELECT campaign,
        count(*) FILTER (holds) AS holders,
        count(purchases) FILTER (holds) AS held,
        count(purchases) FILTER (NOT holds) AS withheld,
        avg(purchases) FILTER (holds) - avg(purchases) FILTER (NOT holds) AS gain,
        var_pop(purchases) FILTER (holds) / held
            + var_pop(purchases) FILTER (NOT holds) / withheld AS noise
    FROM observed
    GROUP BY campaign, recency IS NULL,
        len([edge FOR edge IN [7, 30, 60, 120, 240, 365] IF edge < recency]),
        len([edge FOR edge IN [0, 1, 2, 3, 6, 12] IF edge < frequency])
)
SELECT campaign,
    CAST(sum(holders) AS BIGINT) AS holders,
    CAST(sum(holders - held) AS BIGINT) AS unassessed,
    CAST(sum(if(gain IS NULL, held, 0)) AS BIGINT) AS no_control,
    CAST(sum(if(gain IS NULL, 0, held)) AS BIGINT) AS matched,
    CAST(sum(if(gain IS NULL, 0, withheld)) AS BIGINT) AS controls,
    sum(held * gain) / matched AS uplift,
    sqrt(sum(held * held * noise)) / matched AS standard_error
FROM cells
GROUP BY campaign
