SELECT first_goods_type, second_goods_type, third_goods_type,
    count(*) AS customer_count,
    count(*) FILTER (f_rank = 'F4') AS reached_f4
FROM {marts.nth_order_lists} JOIN {marts.order_frequency_rank} USING (customer)
GROUP BY 1, 2, 3
