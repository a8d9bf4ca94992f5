WITH
cleaned(table_name, raw, record) AS (
    SELECT DISTINCT 'shop_orders', count(*) OVER (), to_json(t) FROM shop_orders t
    UNION SELECT 'order_items', count(*) OVER (), to_json(t) FROM order_items t
    UNION SELECT 'order_payments', count(*) OVER (), to_json(t) FROM order_payments t
    UNION SELECT 'order_reviews', count(*) OVER (), to_json(t) FROM order_reviews t
    UNION SELECT 'customer_profiles', count(*) OVER (), to_json(t) FROM customer_profiles t
    UNION SELECT 'sellers', count(*) OVER (), to_json(t) FROM sellers t
    UNION SELECT 'category_translation', count(*) OVER (), to_json(t) FROM category_translation t
    UNION SELECT 'geolocation', count(*) OVER (), to_json(t)
        FROM (SELECT * REPLACE (0 AS geo_seq) FROM geolocation) t
    UNION SELECT 'product_master', count(*) OVER (), to_json(t) FROM (
        SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name)
        FROM product_master
    ) t
),
fields AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN (
        'shop_orders', 'order_items', 'order_payments', 'order_reviews', 'customer_profiles',
        'sellers', 'category_translation', 'geolocation', 'product_master'
    )
)
SELECT
    table_name, column_name, coalesce(raw, 0) AS raw_rows, count(record) AS cleaned_rows,
    raw_rows - cleaned_rows AS rows_removed,
    count(*) FILTER (json_type(record, column_name) = 'NULL') AS missing_values,
    coalesce(100 * missing_values / nullif(cleaned_rows, 0), 0) AS missing_percentage
FROM fields
LEFT JOIN cleaned USING (table_name)
GROUP BY table_name, column_name, raw
