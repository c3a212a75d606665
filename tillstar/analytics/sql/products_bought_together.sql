WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets, max(basket) OVER () AS all_baskets
    FROM basket_items
)
SELECT
    a.item AS product_a,
    b.item AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    pair_baskets * a.all_baskets / (baskets_a * baskets_b) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets, a.all_baskets
HAVING pair_baskets >= 3
