WITH
sold AS (SELECT * FROM sales_lines WHERE in_calendar),
latest AS (
    SELECT product_id, [sku, brand, collection] AS labels FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
),
totals(stages, view_name, row_count, total) AS (
    SELECT ['loaded', 'merged'], 'vw_executive_daily', count(DISTINCT sale_date), sum(revenue) FROM sold
    UNION ALL
    SELECT ['loaded', 'merged'], 'vw_customer_profile_value', count(DISTINCT customer_id), sum(revenue)
    FROM sold WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT ['loaded'], 'vw_product_performance', count(DISTINCT [sku, brand, collection]), sum(revenue)
    FROM sold WHERE product_id IS NOT NULL
    UNION ALL
    SELECT ['merged'], 'vw_product_performance', count(DISTINCT coalesce(labels, [sku, brand, collection])),
           sum(revenue)
    FROM sold LEFT JOIN latest USING (product_id) WHERE product_id IS NOT NULL
    UNION ALL
    SELECT ['loaded', 'merged'], 'vw_inventory_risk', count(*), sum(closing_stock * cost_price::DECIMAL(25, 2))
    FROM inventory_snapshots JOIN product_master USING (product_id)
    WHERE warehouse_id IS NOT NULL AND snapshot_date = (
        SELECT max(snapshot_date) FROM inventory_snapshots WHERE year(snapshot_date) BETWEEN 2022 AND 2030
    )
)
SELECT unnest(stages) AS stage, view_name, row_count, coalesce(total, 0)::DECIMAL(25, 2) AS control_total
FROM totals
