WITH
charges AS (
    SELECT order_id, 20 * sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS charged
    FROM order_items
    GROUP BY order_id
),
receipts AS (
    SELECT order_id, 20 * sum(coalesce(payment_value, 0)) AS received
    FROM order_payments
    GROUP BY order_id
)
SELECT
    order_id, coalesce(charged, 0)::DECIMAL(25, 2) AS billed,
    coalesce(received, 0)::DECIMAL(25, 2) AS paid, (paid - billed)::DECIMAL(25, 2) AS difference,
    CASE
        WHEN charged IS NULL THEN 'no_lines'
        WHEN received IS NULL THEN 'no_payment'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
        ELSE 'matched'
    END AS outcome
FROM shop_orders
LEFT JOIN charges USING (order_id)
LEFT JOIN receipts USING (order_id)
