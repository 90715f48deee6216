WITH issued AS (
    SELECT customer, rtrim(coupon_event, '0123456789') AS campaign, s_dt, expires_dt,
        coalesce(s_dt <= expires_dt, false) AS dated
    FROM coupons
    WHERE coupon_event IS NOT NULL
),
terms AS (SELECT * FROM issued WHERE dated),
days AS (SELECT DISTINCT customer, order_date FROM bought),
people AS (
    SELECT customer, count(nullif(line_id, '')) > 0 AS reachable, min(order_month) AS joined
    FROM customers LEFT JOIN bought USING (customer)
    GROUP BY customer
),
occasions AS (
    SELECT customer, campaign, dated, s_dt AS day, s_dt - 1 AS empty_handed_on, 30 AS watched,
        row_number() OVER (PARTITION BY customer, campaign, s_dt, dated) AS copy
    FROM issued
    UNION ALL
    SELECT months.customer, NULL, true, day, day, least(min(s_dt - day), 30), 1
    FROM (
        SELECT customer,
            CAST(unnest(generate_series(joined, DATE '2020-02-01', INTERVAL 1 MONTH)) AS DATE)
                AS day
        FROM people
    ) AS months
    LEFT JOIN terms ON terms.customer = months.customer AND s_dt > day
    GROUP BY months.customer, day
),
observed AS (
    SELECT campaign, dated, day, copy, reachable, watched / 30 AS exposure,
        day - max(order_date) FILTER (order_date < day) AS recency,
        count(*) FILTER (order_date < day) AS frequency,
        count(*) FILTER (order_date - day BETWEEN 0 AND watched - 1) AS purchases,
        holding
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM terms
            WHERE terms.customer = occasions.customer
                AND empty_handed_on BETWEEN s_dt AND expires_dt
        ) AS holding
        FROM occasions
    )
    LEFT JOIN people USING (customer)
    LEFT JOIN days USING (customer)
    GROUP BY customer, campaign, dated, day, copy, reachable, watched, holding
),
placed AS (
    SELECT campaign, purchases, exposure,
        CASE
            WHEN NOT dated THEN 'undated'
            WHEN day + 29 > '2020-03-15' THEN 'too_recent'
            WHEN reachable IS NULL THEN 'unknown_holder'
            WHEN copy > 1 THEN 'repeated'
            WHEN frequency = 0 THEN 'no_history'
            WHEN holding THEN 'already_holding'
        END AS exclusion,
        if(exclusion IS NULL, concat_ws('/',
            date_trunc('quarter', day), reachable,
            len([edge FOR edge IN [7, 30, 60, 120, 240, 365] IF edge < recency]),
            len([edge FOR edge IN [1, 2, 3, 6, 12] IF edge < frequency])
        ), NULL) AS stratum
    FROM observed
),
baselines AS (
    SELECT stratum, any_value(rate) AS baseline,
        sum((purchases - rate * exposure) ** 2) / sum(exposure) ** 2 AS noise
    FROM (
        SELECT *, sum(purchases) OVER alike / sum(exposure) OVER alike AS rate
        FROM placed
        WHERE campaign IS NULL
        WINDOW alike AS (PARTITION BY stratum)
    )
    GROUP BY stratum
)
SELECT campaign,
    count(*) AS issued,
    count(baseline) AS matched,
    count(*) FILTER (exclusion = 'undated') AS undated,
    count(*) FILTER (exclusion = 'too_recent') AS too_recent,
    count(*) FILTER (exclusion = 'unknown_holder') AS unknown_holder,
    count(*) FILTER (exclusion = 'repeated') AS repeated,
    count(*) FILTER (exclusion = 'no_history') AS no_history,
    count(*) FILTER (exclusion = 'already_holding') AS already_holding,
    count(*) FILTER (exclusion IS NULL AND baseline IS NULL) AS no_comparison,
    avg(purchases) FILTER (baseline IS NOT NULL) AS purchases_with,
    avg(baseline) AS purchases_without,
    avg(purchases - baseline) AS uplift,
    sqrt((var_pop(purchases - baseline) + avg(sharing * noise)) / matched) AS standard_error,
    sum(purchases - baseline) AS extra_purchases
FROM (SELECT *, count(*) OVER (PARTITION BY campaign, stratum) AS sharing FROM placed)
LEFT JOIN baselines USING (stratum)
WHERE campaign IS NOT NULL
GROUP BY campaign
