WITH keyed(table_name, parts, record) AS (
    SELECT 'shop_orders', [order_id], to_json(t) FROM shop_orders t
    UNION ALL SELECT 'order_items', [order_id, order_item_id::VARCHAR], to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential::VARCHAR], to_json(t)
        FROM order_payments t
    UNION ALL SELECT 'order_reviews', [review_id, order_id], to_json(t) FROM order_reviews t
    UNION ALL SELECT 'customer_profiles', [customer_id], to_json(t) FROM customer_profiles t
    UNION ALL SELECT 'product_master', [product_id], to_json(t) FROM product_master t
    UNION ALL SELECT 'sellers', [seller_id], to_json(t) FROM sellers t
    UNION ALL SELECT 'category_translation', [product_category_name], to_json(t)
        FROM category_translation t
    UNION ALL SELECT 'inventory_snapshots', [snapshot_date::VARCHAR, warehouse_id, product_id],
        to_json(t) FROM inventory_snapshots t
    UNION ALL SELECT 'marketing_campaigns', [campaign_id], to_json(t) FROM marketing_campaigns t
)
SELECT
    table_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_value,
    count(*) AS row_count, count(DISTINCT record) AS distinct_rows,
    bool_or(list_count(parts) < len(parts)) AS has_null
FROM keyed
GROUP BY 1, 2
HAVING row_count > 1 OR has_null
