WITH
customers AS (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS sk FROM customer_profiles),
products AS (SELECT product_id, rank() OVER (ORDER BY product_id) AS sk FROM product_master)
SELECT
    order_id, order_item_id, date_sk, c.sk AS customer_sk, p.sk AS product_sk,
    return_reason AS reason, revenue AS return_value, revenue AS refund_amount, days_to_return
FROM sales_lines
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
WHERE order_status = 'canceled'
