WITH slots AS (
    SELECT as_of, customer, coupon, expires_dt,
        row_number() OVER (PARTITION BY as_of, customer, kind ORDER BY expires_dt, coupon) AS place,
        if(kind = 'other', 'other_' || place, kind) AS slot
    FROM (SELECT *, unnest([DATE '2020-03-15', DATE '2020-03-16']) AS as_of FROM wallet)
    WHERE expires_dt >= as_of AND customer IN (SELECT customer FROM customers)
    QUALIFY place <= if(kind = 'other', 2, 1)
)
SELECT customer, slot,
    today.coupon AS old_coupon,
    tomorrow.coupon AS new_coupon,
    tomorrow.expires_dt AS new_expires_dt
FROM (SELECT * FROM slots WHERE as_of = '2020-03-15') AS today
FULL JOIN (SELECT * FROM slots WHERE as_of = '2020-03-16') AS tomorrow USING (customer, slot)
WHERE today.coupon IS DISTINCT FROM tomorrow.coupon
    OR today.expires_dt IS DISTINCT FROM tomorrow.expires_dt
