SELECT
    order_id,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INT
        AS actual_days
FROM shop_orders
WHERE order_purchase_timestamp >= DATE '2018-07-01' AND actual_days BETWEEN 0 AND 365
