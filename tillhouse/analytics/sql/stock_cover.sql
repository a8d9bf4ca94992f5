WITH
final_counts AS (
    SELECT * FROM inventory_snapshots
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY inventory_id DESC
    ) = 1
),
stock AS (
    SELECT product_id, snapshot_date, sum(closing_stock)::BIGINT AS closing_stock
    FROM final_counts
    GROUP BY product_id, snapshot_date
)
SELECT
    s.product_id, snapshot_date, closing_stock, count(order_id) AS units_90d,
    90 * closing_stock / nullif(units_90d, 0) AS days_of_cover
FROM stock s
LEFT JOIN sales_lines
    ON stated_product_id = s.product_id AND sale_date BETWEEN snapshot_date - 89 AND snapshot_date
GROUP BY s.product_id, snapshot_date, closing_stock
