WITH
counted AS (SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM inventory_snapshots),
stock AS (
    SELECT
        warehouse_id, product_id, month_start, greatest(coalesce(sold_stock, 0), 0) AS weight,
        coalesce(
            opening_stock::BIGINT + received_stock - coalesce(damaged_stock, 0),
            closing_stock::BIGINT + coalesce(sold_stock, 0)
        ) AS stated,
        CASE WHEN stated < 0 THEN 0 ELSE stated END AS supply
    FROM counted
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, month_start
        ORDER BY snapshot_date DESC, inventory_id DESC
    ) = 1
),
parts AS (
    SELECT *, coalesce(weight / nullif(sum(weight) OVER stockists, 0), 1 / count(*) OVER stockists) AS part
    FROM stock WINDOW stockists AS (PARTITION BY product_id, month_start)
),
routes AS (
    SELECT * FROM line_routings
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY routing_id DESC) = 1
),
ordered AS (
    SELECT
        stated_product_id AS product_id, date_trunc('month', sale_date)::DATE AS month_start, warehouse_id,
        count(*) AS units
    FROM sales_lines LEFT JOIN routes USING (order_id, order_item_id)
    WHERE date_trunc('month', sale_date)
        BETWEEN (SELECT min(month_start) FROM counted) AND (SELECT max(month_start) FROM counted)
    GROUP BY 1, 2, 3
),
allocated AS (
    SELECT
        coalesce(o.warehouse_id, p.warehouse_id) AS warehouse_id, o.product_id, o.month_start,
        sum(units * coalesce(part, 1)) AS demand
    FROM ordered o
    LEFT JOIN parts p ON o.warehouse_id IS NULL AND p.product_id = o.product_id AND p.month_start = o.month_start
    GROUP BY 1, 2, 3
    HAVING demand > 0
)
SELECT
    warehouse_id, month_start,
    count(*) AS products_ordered,
    count(*) FILTER (demand > supply + 5e-7) AS products_short,
    round(sum(demand), 6) AS demand_units,
    round(coalesce(sum(demand) FILTER (supply IS NULL), 0), 6) AS unknown_stock_units,
    round(sum(least(demand, supply)) FILTER (supply IS NOT NULL), 6) AS served_units,
    round(
        sum(least(demand, supply)) FILTER (supply IS NOT NULL) / sum(demand) FILTER (supply IS NOT NULL), 6
    ) AS fill_rate
FROM allocated LEFT JOIN stock USING (warehouse_id, product_id, month_start)
GROUP BY warehouse_id, month_start
