WITH
items AS (SELECT order_id || '|' || order_item_id AS row_key, * FROM order_items),
texts AS (
    SELECT 'customer_profiles' AS table_name, column_name, row_key, value
    FROM (SELECT customer_id AS row_key, * FROM customer_profiles)
    UNPIVOT (value FOR column_name IN (
        customer_id, gender, city, state, country, income_segment, loyalty_tier, preferred_channel,
        customer_segment
    ))
    UNION ALL
    SELECT 'product_master', column_name, row_key, value
    FROM (SELECT product_id AS row_key, * FROM product_master)
    UNPIVOT (value FOR column_name IN (
        product_id, collection, supplier, sku, brand, material, color, size, product_status
    ))
    UNION ALL
    SELECT 'marketing_campaigns', column_name, row_key, value
    FROM (SELECT campaign_id AS row_key, * FROM marketing_campaigns)
    UNPIVOT (value FOR column_name IN (campaign_id, campaign_name, channel, campaign_type))
    UNION ALL
    SELECT 'order_items', column_name, row_key, value
    FROM items UNPIVOT (value FOR column_name IN (order_id, carrier, shipping_method))
)
SELECT * FROM texts
WHERE length(value) > CASE
    WHEN column_name = 'gender' THEN 20
    WHEN column_name IN ('city', 'collection', 'supplier', 'carrier') THEN 100
    WHEN column_name = 'campaign_name' THEN 255
    ELSE 50
END
UNION
SELECT 'order_items', column_name, row_key, amount::VARCHAR
FROM items UNPIVOT (amount FOR column_name IN (price, freight_value))
WHERE abs(amount) * 20 >= 100000000
