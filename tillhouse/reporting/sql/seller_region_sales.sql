WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state FROM geolocation
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geo_seq) = 1
)
SELECT
    state, count(DISTINCT order_id) AS total_orders, sum(revenue)::DECIMAL(25, 2) AS total_revenue
FROM sales_lines
JOIN sellers ON seller_id = stated_seller_id
JOIN zips ON zip = seller_zip_code_prefix
GROUP BY ALL
