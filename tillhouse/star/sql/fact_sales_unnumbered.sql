WITH
customers AS (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS sk FROM customer_profiles),
products AS (SELECT product_id, rank() OVER (ORDER BY product_id) AS sk FROM product_master),
vendors AS (SELECT *, rank() OVER (ORDER BY seller_id) AS sk FROM sellers),
zips AS (
    SELECT DISTINCT
        geolocation_zip_code_prefix AS zip,
        dense_rank() OVER (ORDER BY geolocation_zip_code_prefix NULLS LAST) AS sk
    FROM geolocation
),
first_payments AS (
    SELECT order_id, dense_rank() OVER (ORDER BY payment_type) AS sk
    FROM order_payments
    WHERE payment_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY payment_sequential NULLS LAST, payment_type
    ) = 1
)
SELECT
    l.order_id, order_item_id, date_sk, c.sk AS customer_sk, v.sk AS seller_sk, p.sk AS product_sk,
    f.sk AS payment_sk, z.sk AS geography_sk, 1 AS quantity, revenue AS unit_price,
    0::DECIMAL(15, 2) AS discount, freight AS freight_cost, cost_price, revenue AS gross_sales,
    revenue AS net_sales, profit, margin, actual_days AS delivery_days,
    coalesce(order_status = 'delivered', false) AS is_delivered
FROM sales_lines l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN vendors v ON v.seller_id = l.stated_seller_id
LEFT JOIN zips z ON z.zip = v.seller_zip_code_prefix
LEFT JOIN first_payments f ON f.order_id = l.order_id
