WITH delivered AS (
    SELECT
        carrier, state,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 3600e6 AS taken
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN customer_profiles USING (customer_id)
)
SELECT carrier, state, list(taken ORDER BY taken) AS durations
FROM delivered
WHERE taken IS NOT NULL
GROUP BY ALL
