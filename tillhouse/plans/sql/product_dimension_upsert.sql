WITH
latest AS (
    SELECT *, min(change_id) OVER (PARTITION BY product_id) AS first_change
    FROM product_changes
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
),
current_values AS (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT * FROM product_master ANTI JOIN latest USING (product_id)
)
SELECT
    v.product_id,
    row_number() OVER (ORDER BY p.product_id NULLS LAST, v.first_change) AS product_sk,
    v.sku, v.brand, v.collection, p.material, p.color, p.size, p.supplier, v.cost_price, v.mrp,
    p.launch_date, v.product_status
FROM current_values v
LEFT JOIN product_master p ON p.product_id = v.product_id
