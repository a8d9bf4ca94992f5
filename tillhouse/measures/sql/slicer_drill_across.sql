WITH
orders AS (
    SELECT order_id, order_status, month(order_purchase_timestamp) AS order_month
    FROM shop_orders
    JOIN customer_profiles USING (customer_id)
    WHERE year(order_purchase_timestamp) + 8 = 2026 AND city = 'Velmora'
),
items AS (
    SELECT * FROM orders JOIN order_items USING (order_id) LEFT JOIN product_master USING (product_id)
)
SELECT
    m::INT AS month,
    (SELECT sum(20 * price) FROM items WHERE order_month = m AND supplier = 'Harnvale Works')
        ::DECIMAL(25, 2) AS net_revenue,
    (SELECT count(*) FROM items WHERE order_month = m AND order_status = 'canceled')
        AS returned_lines,
    (SELECT sum(20 * freight_value) FROM items WHERE order_month = m)
        ::DECIMAL(25, 2) AS shipping_cost,
    (SELECT sum(20 * p.payment_value) FROM orders JOIN order_payments p USING (order_id)
        WHERE order_month = m)::DECIMAL(25, 2) AS payment_value,
    (SELECT count(*) FROM orders JOIN order_reviews USING (order_id) WHERE order_month = m)
        AS review_count,
    (SELECT sum(daily_spend) FROM marketing_campaigns
        WHERE year(start_date) = 2026 AND month(start_date) = m)::DECIMAL(25, 2) AS marketing_spend
FROM generate_series(1, 12) months(m)
