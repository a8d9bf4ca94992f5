WITH members(dimension, member, detail) AS (
    SELECT 'seller', seller_id, NULL::VARCHAR FROM sellers
    UNION SELECT 'category', product_category_name, product_category_name_english
        FROM category_translation
    UNION SELECT 'warehouse', warehouse_id, NULL FROM inventory_snapshots
    UNION SELECT 'campaign', campaign_id, campaign_name FROM marketing_campaigns
    UNION SELECT 'payment', payment_type, NULL FROM order_payments
    UNION SELECT 'shipping', carrier, shipping_method FROM order_items
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member, detail NULLS FIRST) AS sk
FROM members
WHERE member IS NOT NULL
