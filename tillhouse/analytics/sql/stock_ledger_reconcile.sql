WITH ledger AS (
    SELECT
        *,
        closing_stock::BIGINT + sold_stock + damaged_stock AS outflow,
        CASE WHEN outflow - received_stock IS NOT NULL
            THEN greatest(outflow - received_stock, 0)
        END AS opening,
        outflow - opening AS received
    FROM inventory_snapshots
)
SELECT
    inventory_id, opening AS opening_stock, received AS received_stock,
    opening IS NOT NULL
        AND (opening IS DISTINCT FROM l.opening_stock OR received <> l.received_stock) AS adjusted,
    (closing_stock * cost_price::DECIMAL(25, 2))::DECIMAL(25, 2) AS inventory_value,
    CASE
        WHEN closing_stock = 0 THEN 'Out of Stock'
        WHEN closing_stock <= reorder_level THEN 'Reorder'
        ELSE 'Healthy'
    END AS stock_status
FROM ledger l
LEFT JOIN product_master USING (product_id)
