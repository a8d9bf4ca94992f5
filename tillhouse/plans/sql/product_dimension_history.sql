WITH
states AS (
    SELECT *, row(sku, brand, collection, cost_price, mrp, product_status) AS tracked
    FROM (
        SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL
        UNION ALL BY NAME SELECT * FROM product_master
    )
),
opening AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
)
SELECT
    product_id, row_number() OVER history AS version, sku, brand, collection, cost_price, mrp, product_status,
    change_id AS from_change_id, lead(change_id) OVER history AS to_change_id,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
    lead(change_id) OVER history IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
