WITH RECURSIVE
contents AS (
    SELECT DISTINCT order_id, product_id FROM order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM contents),
items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM contents QUALIFY support >= 5),
subsets(order_id, products, last_product, set_size, supports) AS (
    SELECT order_id, product_id, product_id, 1, support::DOUBLE FROM items
    UNION ALL
    SELECT s.order_id, products || ',' || product_id, product_id, set_size + 1, supports * support
    FROM subsets s
    JOIN items i ON i.order_id = s.order_id AND product_id > last_product
    WHERE set_size < 4
)
SELECT
    products, set_size, count(*) AS basket_count,
    count(*) * pow((SELECT n FROM baskets), set_size - 1) / min(supports) AS lift
FROM subsets
WHERE set_size > 1
GROUP BY products, set_size
HAVING count(*) >= 5
