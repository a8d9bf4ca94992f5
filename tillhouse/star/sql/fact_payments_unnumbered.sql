WITH customers AS (
    SELECT customer_id, rank() OVER (ORDER BY customer_id) AS customer_sk FROM customer_profiles
)
SELECT
    order_id, payment_sequential,
    coalesce(strftime(order_purchase_timestamp + INTERVAL 8 YEAR, '%Y%m%d')::INT, -1) AS date_sk,
    customer_sk, payment_type AS payment_method, payment_installments AS installments,
    (20 * payment_value)::DECIMAL(18, 2) AS payment_value
FROM order_payments
JOIN shop_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
