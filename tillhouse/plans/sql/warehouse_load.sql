WITH
orders AS (SELECT order_id, year(order_purchase_timestamp) + 8 AS sale_year FROM shop_orders),
facts(table_name, fact_year) AS (
    SELECT unnest(['fact_sales', 'fact_shipping']), year(sale_date) FROM sales_lines
    UNION ALL SELECT 'fact_returns', year(sale_date) FROM sales_lines WHERE order_status = 'canceled'
    UNION ALL SELECT 'fact_reviews', sale_year FROM order_reviews JOIN orders USING (order_id)
    UNION ALL SELECT 'fact_payments', sale_year FROM order_payments JOIN orders USING (order_id)
    UNION ALL SELECT 'fact_inventory', year(snapshot_date) FROM inventory_snapshots
    UNION ALL SELECT 'fact_marketing', year(start_date) FROM marketing_campaigns
)
SELECT
    table_name,
    CASE WHEN fact_year BETWEEN 2022 AND 2030 THEN 'loaded' ELSE 'rejected' END AS outcome,
    CASE WHEN fact_year BETWEEN 2022 AND 2030 THEN fact_year::INT END AS year,
    count(*) AS row_count
FROM facts
GROUP BY ALL
