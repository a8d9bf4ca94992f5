WITH counts AS (
    SELECT
        *,
        CASE
            WHEN closing_stock = 0 THEN 'Out of Stock'
            WHEN closing_stock <= reorder_level THEN 'Reorder'
            ELSE 'Healthy'
        END AS stock_status
    FROM inventory_snapshots
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
        AND closing_stock IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, product_id, snapshot_date ORDER BY inventory_id DESC
    ) = 1
)
SELECT
    warehouse_id, product_id, snapshot_date, closing_stock,
    lag(stock_status) OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)
        AS previous_status,
    stock_status
FROM counts
QUALIFY stock_status <> coalesce(previous_status, 'Healthy')
