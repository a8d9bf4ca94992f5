SELECT DISTINCT
    review_id, order_id, customer_id, review_score,
    ((epoch_us(review_answer_timestamp) - epoch_us(order_purchase_timestamp)) // 3600000000)::INT
        AS hours_to_answer
FROM order_reviews
JOIN shop_orders USING (order_id)
WHERE review_answer_timestamp
    BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 720 HOUR
