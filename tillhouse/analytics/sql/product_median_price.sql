SELECT
    product_id, count(order_id) AS sold_stock,
    coalesce(median((20 * price)::DOUBLE), 1000) AS median_price,
    count(price) = 0 AS is_fallback
FROM product_master
LEFT JOIN order_items USING (product_id)
GROUP BY product_id
