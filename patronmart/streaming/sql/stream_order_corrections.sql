WITH lines AS (
    SELECT *, if(order_dt >= '2019-10-01', 110, if(order_dt >= '2019-01-21', 108, NULL)) AS divisor
    FROM {ingest.order_lines_upsert}
    WHERE customer NOT NULL AND order_dt NOT NULL AND coalesce(cancel_dt, return_dt) IS NULL
)
SELECT customer,
    count(*) AS line_count,
    count(DISTINCT CAST(order_dt AS DATE)) AS order_times,
    coalesce(sum(coalesce(CAST(round(price * 100 / divisor) AS DECIMAL(28, 2)), price) * qty), 0)
        AS net_sales
FROM lines
GROUP BY customer
