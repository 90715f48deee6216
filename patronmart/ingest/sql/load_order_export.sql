WITH cells AS (
    SELECT export_row,
        unnest(['order_dt', 'ship_dt', 'cancel_dt', 'return_dt', 'price', 'qty', 'amt', 'regular'])
            AS field,
        trim(unnest([order_dt, ship_dt, cancel_dt, return_dt, price, qty, amt, regular]), ' ')
            AS cell
    FROM order_export
),
parsed AS (
    SELECT *,
        CASE WHEN suffix(field, '_dt') AND NOT prefix(cell, '0000') AND cell[12:13] <> '24'
            AND regexp_full_match(cell, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)( \d\d:\d\d:[0-5]\d)?')
        THEN TRY_CAST(replace(cell, '/', '-') AS TIMESTAMP) END AS moment,
        CASE WHEN NOT suffix(field, '_dt') AND regexp_full_match(cell, '-?\d{1,15}(\.\d\d?)?')
        THEN TRY_CAST(cell AS DECIMAL(18, 2)) END AS number
    FROM cells
),
typed AS (
    SELECT export_row,
        max(moment) FILTER (field = 'order_dt') AS order_dt,
        max(moment) FILTER (field = 'ship_dt') AS ship_dt,
        max(moment) FILTER (field = 'cancel_dt') AS cancel_dt,
        max(moment) FILTER (field = 'return_dt') AS return_dt,
        max(number) FILTER (field = 'price') AS price,
        CAST(max(number) FILTER (field = 'qty') AS DOUBLE) AS qty,
        CAST(max(number) FILTER (field = 'amt') AS DOUBLE) AS amt,
        CAST(max(number) FILTER (field = 'regular') AS DOUBLE) AS regular,
        string_agg(field, ',' ORDER BY field)
            FILTER (cell <> '' AND moment IS NULL AND number IS NULL) AS bad_fields
    FROM parsed
    GROUP BY export_row
)
SELECT export_row, order_id, customer, goods, regular_sales,
    typed.* EXCLUDE (export_row),
    bad_fields IS NULL AS accepted
FROM order_export JOIN typed USING (export_row)
