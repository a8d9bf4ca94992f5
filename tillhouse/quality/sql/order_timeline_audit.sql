WITH steps(order_id, position, step, moment) AS (
    SELECT order_id, 1, 'order_purchase_timestamp', order_purchase_timestamp FROM shop_orders
    UNION ALL SELECT order_id, 2, 'order_approved_at', order_approved_at FROM shop_orders
    UNION ALL SELECT order_id, 3, 'order_delivered_carrier_date', order_delivered_carrier_date
        FROM shop_orders
    UNION ALL SELECT order_id, 4, 'order_delivered_customer_date', order_delivered_customer_date
        FROM shop_orders
)
SELECT
    order_id, later.step, max(epoch_us(sooner.moment) - epoch_us(later.moment)) / 3600e6 AS hours_early
FROM steps later
JOIN steps sooner USING (order_id)
WHERE sooner.position < later.position AND sooner.moment > later.moment
GROUP BY order_id, later.step
