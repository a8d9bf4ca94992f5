WITH products AS (SELECT *, rank() OVER (ORDER BY product_id) AS product_sk FROM product_master)
SELECT
    inventory_id, coalesce(strftime(snapshot_date, '%Y%m%d')::INT, -1) AS date_sk,
    CASE WHEN warehouse_id IS NOT NULL
        THEN dense_rank() OVER (ORDER BY warehouse_id NULLS LAST)
    END AS warehouse_sk,
    product_sk, opening_stock, received_stock, sold_stock, damaged_stock, closing_stock,
    (closing_stock * cost_price::DECIMAL(25, 2))::DECIMAL(25, 2) AS inventory_value
FROM inventory_snapshots
LEFT JOIN products USING (product_id)
