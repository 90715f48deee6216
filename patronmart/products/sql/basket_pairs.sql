WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY goods) AS support
    FROM (SELECT DISTINCT order_id, goods FROM sold WHERE order_id NOT NULL AND goods NOT NULL)
)
SELECT a.goods AS goods_a, b.goods AS goods_b,
    count(*) AS basket_count,
    count(*) / a.support AS confidence_ab,
    count(*) / b.support AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.support * b.support) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.goods < b.goods
GROUP BY a.goods, b.goods, a.support, b.support
HAVING count(*) >= 5
