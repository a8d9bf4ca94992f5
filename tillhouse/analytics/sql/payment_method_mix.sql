WITH dated AS (
    SELECT
        (year(order_purchase_timestamp) + 8)::INT AS year, payment_type, payment_installments,
        20 * payment_value AS amount
    FROM order_payments
    JOIN shop_orders USING (order_id)
)
SELECT
    year, payment_type AS payment_method, count(*) AS payments,
    avg(payment_installments) FILTER (payment_installments > 0) AS avg_installments,
    sum(amount)::DECIMAL(25, 2) AS payment_value,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY year), 0) AS value_share
FROM dated
WHERE year BETWEEN 2022 AND 2030
GROUP BY year, payment_type
