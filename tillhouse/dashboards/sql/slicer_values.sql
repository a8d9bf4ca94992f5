WITH offered(slicer, value) AS (
    SELECT 'city', city FROM customer_profiles
    UNION SELECT 'customer_segment', customer_segment FROM customer_profiles
    UNION SELECT 'supplier', supplier FROM product_master
    UNION SELECT 'category', product_category_name_english FROM category_translation
)
SELECT *, row_number() OVER (PARTITION BY slicer ORDER BY value NULLS FIRST) AS position
FROM offered
