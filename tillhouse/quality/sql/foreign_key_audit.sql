WITH
dates(table_name, column_name, fact_date) AS (
    SELECT 'shop_orders', 'order_purchase_timestamp',
        (order_purchase_timestamp + INTERVAL 8 YEAR)::DATE FROM shop_orders
    UNION ALL SELECT 'inventory_snapshots', 'snapshot_date', snapshot_date FROM inventory_snapshots
    UNION ALL SELECT 'marketing_campaigns', 'start_date', start_date FROM marketing_campaigns
),
violations(table_name, column_name, missing_value) AS (
    SELECT table_name, column_name, coalesce(strftime(fact_date, '%Y%m%d'), '-1') FROM dates
        WHERE fact_date IS NULL OR year(fact_date) NOT BETWEEN 2022 AND 2030
    UNION ALL SELECT 'order_items', 'order_id', order_id
        FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id
        FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id
        FROM order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id
        FROM order_items ANTI JOIN product_master USING (product_id)
    UNION ALL SELECT 'inventory_snapshots', 'product_id', product_id
        FROM inventory_snapshots ANTI JOIN product_master USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id
        FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id
        FROM shop_orders ANTI JOIN customer_profiles USING (customer_id)
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix
        FROM sellers ANTI JOIN geolocation ON geolocation_zip_code_prefix = seller_zip_code_prefix
    UNION ALL SELECT 'product_master', 'product_category_name', product_category_name
        FROM product_master ANTI JOIN category_translation USING (product_category_name)
)
SELECT *, count(*) AS row_count FROM violations WHERE missing_value IS NOT NULL GROUP BY ALL
