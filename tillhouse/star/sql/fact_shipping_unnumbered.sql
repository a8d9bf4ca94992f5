WITH
customers AS (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS sk FROM customer_profiles),
vendors AS (SELECT seller_id, rank() OVER (ORDER BY seller_id) AS sk FROM sellers)
SELECT
    order_id, order_item_id, date_sk, v.sk AS seller_sk, c.sk AS customer_sk, carrier,
    shipping_method, freight AS shipping_cost, estimated_days, actual_days,
    coalesce(actual_days > estimated_days, false) AS late_delivery
FROM sales_lines
LEFT JOIN customers c USING (customer_id)
LEFT JOIN vendors v ON v.seller_id = stated_seller_id
