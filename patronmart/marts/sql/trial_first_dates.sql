SELECT customer,
    min(ship_date) FILTER (goods_type = 'メイクトライアル') AS first_mtr_date,
    min(ship_date) FILTER (goods_type = 'モイスチャートライアル') AS first_smtr_date,
    min(ship_date) FILTER (goods_type = 'バランシングトライアル') AS first_sbtr_date,
    min(ship_date) FILTER (goods_type = 'バイタライジングトライアル') AS first_svtr_date
FROM mart_lines
GROUP BY customer
