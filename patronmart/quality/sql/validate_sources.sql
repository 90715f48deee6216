WITH line_faults AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (coalesce(customer NOT IN (SELECT customer FROM customers), true))
            AS unknown_customer,
        count(*) FILTER (coalesce(goods NOT IN (SELECT goods FROM goods_work), true))
            AS unknown_goods,
        count(regular_sales) FILTER (
            regular_sales NOT IN (SELECT regular_sales FROM regulars WHERE regular_sales NOT NULL)
        ) AS unknown_contract,
        count(*) - count(order_dt) AS no_order_date,
        count(*) - count(value) AS no_value,
        count(*) FILTER (ship_date < order_date) AS shipped_before_order
    FROM priced
),
coupon_faults AS (
    SELECT count(*) AS total_rows,
        count(*) - count(DISTINCT coupon) AS repeated_coupon,
        count(*) FILTER (coalesce(customer NOT IN (SELECT customer FROM customers), true))
            AS unknown_holder,
        count(*) FILTER (coupon_event IS NULL OR expires_dt IS NULL) AS unrankable_coupon,
        count(*) FILTER (expires_dt < s_dt) AS expires_before_start
    FROM coupons
)
SELECT rule_name, bad_rows, total_rows
FROM (UNPIVOT line_faults ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE bad_rows)
UNION ALL
SELECT rule_name, bad_rows, total_rows
FROM (UNPIVOT coupon_faults ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE bad_rows)
UNION ALL
SELECT 'repeated_customer', count(*) - count(DISTINCT customer), count(*) FROM customers
UNION ALL
SELECT 'repeated_goods', count(*) - count(DISTINCT goods), count(*) FROM goods_work
UNION ALL
SELECT 'incomplete_contract', count(*) FILTER (regular_sales IS NULL OR create_dt IS NULL), count(*)
FROM regulars
