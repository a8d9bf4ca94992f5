WITH medians AS (
    SELECT product_id, median(price::DECIMAL(12, 3)) AS middle FROM order_items
    WHERE price > 0
    GROUP BY product_id
)
SELECT DISTINCT
    order_id, order_item_id, product_id, price, middle::DOUBLE AS median_price,
    CASE
        WHEN price <= 0 THEN 'not_positive'
        WHEN price >= 10 * middle THEN 'too_high'
        WHEN 10 * price <= middle THEN 'too_low'
    END AS finding
FROM order_items
LEFT JOIN medians USING (product_id)
WHERE finding IS NOT NULL
