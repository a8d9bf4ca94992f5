WITH
customers AS (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS sk FROM customer_profiles),
products AS (SELECT product_id, rank() OVER (ORDER BY product_id) AS sk FROM product_master),
first_items AS (
    SELECT order_id, product_id FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
)
SELECT
    review_id, order_id,
    coalesce(strftime(order_purchase_timestamp + INTERVAL 8 YEAR, '%Y%m%d')::INT, -1) AS date_sk,
    c.sk AS customer_sk, p.sk AS product_sk, review_score,
    (0.2 * review_score)::DECIMAL(15, 2) AS sentiment_score,
    coalesce(length(review_comment_message), 0)::INT AS review_length
FROM order_reviews
JOIN shop_orders USING (order_id)
LEFT JOIN first_items USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
