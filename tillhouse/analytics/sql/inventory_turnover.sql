SELECT
    warehouse_id, snapshot_date, count(*) AS stock_counts,
    count(*) FILTER (closing_stock = 0) / count(*) AS stock_out_rate,
    sum(sold_stock) FILTER (opening_stock IS NOT NULL AND closing_stock IS NOT NULL)
        / nullif(sum((opening_stock::BIGINT + closing_stock) / 2) FILTER (sold_stock IS NOT NULL), 0)
        AS turnover
FROM inventory_snapshots
WHERE snapshot_date IS NOT NULL
GROUP BY warehouse_id, snapshot_date
