-- Keys are assigned by the build, so only a date can point to a row that is not there.
WITH
orders AS (
    SELECT order_id, (order_purchase_timestamp + INTERVAL 8 YEAR)::DATE AS sale_date FROM shop_orders
),
facts(table_name, fact_date) AS (
    SELECT unnest(['fact_sales', 'fact_shipping']), sale_date FROM sales_lines
    UNION ALL SELECT 'fact_returns', sale_date FROM sales_lines WHERE order_status = 'canceled'
    UNION ALL SELECT 'fact_reviews', sale_date FROM order_reviews JOIN orders USING (order_id)
    UNION ALL SELECT 'fact_payments', sale_date FROM order_payments JOIN orders USING (order_id)
    UNION ALL SELECT 'fact_inventory', snapshot_date FROM inventory_snapshots
    UNION ALL SELECT 'fact_marketing', start_date FROM marketing_campaigns
)
SELECT
    table_name, 'date_sk' AS column_name, 'foreign key' AS rule,
    coalesce(strftime(fact_date, '%Y%m%d')::INT, -1)::VARCHAR AS key_value, count(*) AS row_count
FROM facts
WHERE fact_date IS NULL OR year(fact_date) NOT BETWEEN 2022 AND 2030
GROUP BY ALL
