WITH
first_items AS (
    SELECT order_id, carrier FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
),
delays AS (
    SELECT
        order_id, epoch_us(order_purchase_timestamp) AS purchased,
        floor((epoch_us(order_delivered_customer_date) - purchased) / 86400e6)
            - floor((epoch_us(order_estimated_delivery_date) - purchased) / 86400e6) AS delay
    FROM shop_orders
)
SELECT
    carrier,
    CASE
        WHEN delay <= 0 THEN 'on_time'
        WHEN delay <= 3 THEN 'late_1_3'
        WHEN delay <= 7 THEN 'late_4_7'
        WHEN delay > 7 THEN 'late_8_plus'
        ELSE 'unknown'
    END AS delay_band,
    count(*) AS review_count, avg(review_score) AS avg_score,
    avg((review_score <= 2)::INT) AS low_score_share
FROM order_reviews
JOIN delays USING (order_id)
LEFT JOIN first_items USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
