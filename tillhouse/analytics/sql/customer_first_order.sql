SELECT
    customer_id, min(order_purchase_timestamp) + INTERVAL 8 YEAR AS first_order_at,
    (first_order_at::DATE - signup_date)::INT AS days_from_signup
FROM customer_profiles
LEFT JOIN shop_orders USING (customer_id)
GROUP BY customer_id, signup_date
