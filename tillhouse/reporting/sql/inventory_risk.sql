SELECT
    inventory_id, warehouse_name, sku, closing_stock,
    (closing_stock * cost_price::DECIMAL(25, 2))::DECIMAL(25, 2) AS inventory_value,
    CASE
        WHEN closing_stock = 0 THEN 'Out of Stock'
        WHEN closing_stock < 50 THEN 'Low Stock'
        ELSE 'Healthy'
    END AS stock_status
FROM inventory_snapshots
JOIN product_master USING (product_id)
WHERE warehouse_id IS NOT NULL
    AND snapshot_date = (SELECT max(snapshot_date) FROM inventory_snapshots)
