WITH pairs(chosen_slicer, chosen_value, slicer, value) AS (
    SELECT 'city', city, 'customer_segment', customer_segment FROM customer_profiles
    UNION SELECT 'customer_segment', customer_segment, 'city', city FROM customer_profiles
    UNION SELECT 'category', product_category_name_english, 'supplier', supplier
    FROM product_master LEFT JOIN category_translation USING (product_category_name)
)
SELECT *, row_number() OVER (PARTITION BY chosen_slicer, chosen_value ORDER BY value NULLS FIRST) AS position
FROM pairs
