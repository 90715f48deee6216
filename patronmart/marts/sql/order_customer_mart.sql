SELECT DATE '2020-03-15' AS date, CAST(2020 AS DOUBLE) AS year, CAST(3 AS DOUBLE) AS month,
    frequency.*,
    shipments.* EXCLUDE (customer),
    this_month.* EXCLUDE (customer),
    total_in_a_year,
    recency.* EXCLUDE (customer),
    first_goods_type, second_goods_type, third_goods_type,
    one_year_goods_type, latest_goods_type, all_goods_type,
    first_product_name, second_product_name, third_product_name,
    one_year_product_name, latest_product_name, all_product_name,
    first_goods, second_goods, third_goods, one_year_goods, latest_goods, all_goods,
    one_year_ltv, two_year_ltv,
    trials.* EXCLUDE (customer),
    make_order_times, make_product_order_time, skincare_order_times, skincare_product_order_time,
    first_goods_line, second_goods_line, third_goods_line,
    one_year_goods_line, latest_goods_line, all_goods_line,
    regular_times, skin_mois_times, skin_seramu_times, mat_found_times, ground_night_times
FROM {marts.order_frequency_rank} AS frequency
JOIN {marts.nth_ship_dates} AS shipments USING (customer)
JOIN {marts.month_sales_by_kind} AS this_month USING (customer)
JOIN {marts.forward_year_sales} AS coming_year USING (customer)
JOIN {marts.category_recency} AS recency USING (customer)
JOIN {marts.nth_order_lists} AS early_lists USING (customer)
JOIN {marts.latest_order_lists} AS latest_lists USING (customer)
JOIN {marts.history_lists} AS period_lists USING (customer)
JOIN {marts.customer_ltv} AS lifetime USING (customer)
JOIN {marts.trial_first_dates} AS trials USING (customer)
JOIN {marts.distinct_order_counts} AS order_counts USING (customer)
