WITH profiles AS (
    SELECT customer,
        max(nullif(line_id, '')) AS line_id,
        max(hb_coupon_expires_dt) AS birthday_expiry,
        max(coupon_expires_dt_1) AS other_expiry
    FROM {marts.coupon_customer_mart}
    GROUP BY customer
)
SELECT coalesce(f_rank, 'F0') AS f_rank,
    coalesce(skincare_active, false) AS skincare_active,
    coalesce(make_active, false) AS make_active,
    count(*) AS customer_count,
    count(line_id) AS reachable,
    count(birthday_expiry) AS with_birthday_coupon,
    count(other_expiry) AS with_other_coupon,
    sum(total_in_a_month) AS month_sales,
    avg(one_year_ltv) AS mean_one_year_ltv
FROM profiles LEFT JOIN {marts.order_customer_mart} USING (customer)
GROUP BY 1, 2, 3
