SELECT
    product_id, row_number() OVER (ORDER BY product_id) AS product_sk,
    sku, brand, collection, material, color, size, supplier, cost_price, mrp, launch_date,
    product_status, product_category_name AS category_name,
    product_category_name_english AS category_name_english
FROM product_master
LEFT JOIN category_translation USING (product_category_name)
