WITH
latest AS (
    SELECT *, min(change_id) OVER (PARTITION BY product_id) AS first_change
    FROM product_changes
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
),
merged AS (
    SELECT * FROM latest UNION ALL BY NAME SELECT * FROM product_master ANTI JOIN latest USING (product_id)
),
sold AS (SELECT * FROM sales_lines WHERE in_calendar),
reviewed AS (
    SELECT stated_product_id
    FROM (SELECT * FROM sold QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1)
    JOIN order_reviews USING (order_id)
)
SELECT
    m.product_id, row_number() OVER (ORDER BY p.product_id NULLS LAST, m.first_change) AS product_sk,
    m.sku, m.cost_price,
    (SELECT count(*) FROM sold WHERE stated_product_id = m.product_id) AS sales_rows,
    (SELECT count(*) FROM sold WHERE stated_product_id = m.product_id AND order_status = 'canceled') AS return_rows,
    (SELECT count(*) FROM inventory_snapshots i
     WHERE i.product_id = m.product_id AND year(snapshot_date) BETWEEN 2022 AND 2030) AS inventory_rows,
    (SELECT count(*) FROM reviewed WHERE stated_product_id = m.product_id) AS review_rows,
    (SELECT sum(revenue) - count(revenue) * m.cost_price::DECIMAL(19, 2)
     FROM sold WHERE stated_product_id = m.product_id)::DECIMAL(25, 2) AS profit
FROM merged m LEFT JOIN product_master p ON p.product_id = m.product_id
