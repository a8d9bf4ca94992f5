WITH missing AS (
    SELECT
        count(*) AS row_count,
        0 AS sales_sk, 0 AS order_id, 0 AS order_item_id, 0 AS date_sk, 0 AS quantity, 0 AS discount,
        0 AS margin, 0 AS is_delivered,
        count(*) - count(l.customer_id) AS customer_sk,
        count(*) - count(l.product_id) AS product_sk,
        count(*) - count(s.seller_id) AS seller_sk,
        count(*) - count(g.zip) AS geography_sk,
        count(*) - count(p.order_id) AS payment_sk,
        count(*) - count(l.revenue) AS unit_price,
        count(*) - count(l.revenue) AS gross_sales,
        count(*) - count(l.revenue) AS net_sales,
        count(*) - count(l.freight) AS freight_cost,
        count(*) - count(l.cost_price) AS cost_price,
        count(*) - count(l.profit) AS profit,
        count(*) - count(l.actual_days) AS delivery_days
    FROM sales_lines l
    LEFT JOIN sellers s ON s.seller_id = l.stated_seller_id
    LEFT JOIN (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM geolocation) g
        ON g.zip = s.seller_zip_code_prefix
    LEFT JOIN (SELECT DISTINCT order_id FROM order_payments WHERE payment_type IS NOT NULL) p
        ON p.order_id = l.order_id
)
SELECT
    column_name, row_count, missing_values,
    coalesce(100 * missing_values / nullif(row_count, 0), 0) AS missing_percentage
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE missing_values)
