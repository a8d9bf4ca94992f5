SELECT
    inventory_id, warehouse_id, p.product_id, closing_stock,
    CASE
        WHEN closing_stock = 0 THEN 'Out of Stock'
        WHEN closing_stock < 10 THEN 'Low Stock'
        ELSE 'Healthy'
    END AS stock_status
FROM inventory_snapshots s
LEFT JOIN product_master p ON p.product_id = s.product_id
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_snapshots)
