WITH counts AS (
    SELECT * FROM inventory_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, product_id, snapshot_date ORDER BY inventory_id DESC
    ) = 1
)
SELECT
    c.warehouse_id, c.product_id, c.snapshot_date, p.snapshot_date AS previous_date,
    (date_diff('month', p.snapshot_date, c.snapshot_date) - 1)::INT AS missing_months,
    CASE WHEN missing_months = 0 THEN c.opening_stock::BIGINT - p.closing_stock END AS unexplained_units
FROM counts c
ASOF JOIN counts p
    ON p.warehouse_id = c.warehouse_id AND p.product_id = c.product_id
    AND c.snapshot_date > p.snapshot_date
WHERE missing_months > 0 OR unexplained_units <> 0
