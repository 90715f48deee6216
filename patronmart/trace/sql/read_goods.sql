SELECT * FROM goods_work
