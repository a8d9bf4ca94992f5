WITH
dated AS (SELECT *, date_trunc('month', sale_date) AS month_start FROM sales_lines WHERE in_calendar),
zips AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state FROM geolocation
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geo_seq) = 1
),
active AS (
    SELECT DISTINCT customer_id, month_start FROM dated
    WHERE customer_id IN (
        SELECT customer_id FROM sales_lines GROUP BY ALL HAVING min(date_sk) >= 20220101
    )
)
-- Wrapping a value in a list makes a null count as one more distinct value.
SELECT 'mv_sales_daily' AS table_name, count(DISTINCT sale_date) AS row_count FROM dated
UNION ALL SELECT 'mv_sales_monthly', count(DISTINCT month_start) FROM dated
UNION ALL SELECT 'mv_sales_yearly', count(DISTINCT year(sale_date)) FROM dated
UNION ALL SELECT 'mv_customer_retention', count(DISTINCT month_start) FROM dated
UNION ALL SELECT 'mv_top_products', count(DISTINCT product_id) FROM sales_lines
UNION ALL SELECT 'mv_customer_ltv', count(DISTINCT customer_id) FROM sales_lines
UNION ALL SELECT 'mv_category_sales', count(DISTINCT [collection]) FROM sales_lines
    WHERE product_id IS NOT NULL
UNION ALL SELECT 'mv_region_sales', count(DISTINCT [state]) FROM sales_lines
    JOIN sellers ON seller_id = stated_seller_id
    JOIN zips ON zip = seller_zip_code_prefix
UNION ALL SELECT 'mv_shipping_performance', count(DISTINCT [carrier]) FROM sales_lines
UNION ALL SELECT 'mv_marketing_roi', count(DISTINCT campaign_id) FROM marketing_campaigns
UNION ALL SELECT 'mv_return_analysis', count(DISTINCT [product_id]) FROM sales_lines
    WHERE order_status = 'canceled'
UNION ALL SELECT 'mv_cohort_analysis', count(DISTINCT [a.month_start, b.month_start])
    FROM active a JOIN active b USING (customer_id)
UNION ALL SELECT 'mv_inventory_health', count(*) FROM inventory_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_snapshots)
