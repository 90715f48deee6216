SELECT id, CAST(qty AS DOUBLE) AS qty, CAST(amt AS DOUBLE) AS amt, regular,
    TRY_CAST(regexp_extract(regular, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS delivery_no
FROM order_lines
