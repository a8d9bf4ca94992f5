WITH orders AS (
    SELECT
        c.state,
        (SELECT sum(20 * price) FROM order_items i WHERE i.order_id = o.order_id) AS order_value,
        order_purchase_timestamp::DATE + INTERVAL 8 YEAR AS purchased,
        order_delivered_carrier_date::DATE + INTERVAL 8 YEAR AS shipped,
        order_delivered_customer_date::DATE + INTERVAL 8 YEAR AS delivered,
        order_estimated_delivery_date::DATE + INTERVAL 8 YEAR AS promised
    FROM shop_orders o LEFT JOIN customer_profiles c USING (customer_id)
    WHERE order_status IS DISTINCT FROM 'canceled'
)
SELECT
    today::DATE AS full_date, state, count(*) AS open_orders,
    count(*) FILTER (shipped IS NULL OR shipped > today) AS unshipped_orders,
    count(*) FILTER (promised < today) AS overdue_orders,
    coalesce(sum(order_value), 0)::DECIMAL(25, 2) AS open_value
FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) calendar(today)
JOIN orders ON purchased <= today AND today < coalesce(delivered, TIMESTAMP '2031-01-01')
GROUP BY ALL
