WITH
priced AS (
    SELECT seller_id, year(sale_date)::INT AS year, month(sale_date)::INT AS month, revenue
    FROM sales_lines
    LEFT JOIN sellers ON seller_id = stated_seller_id
    WHERE in_calendar AND revenue IS NOT NULL
),
both_years AS (
    SELECT seller_id, year, month, revenue, NULL AS earlier FROM priced
    UNION ALL SELECT seller_id, year + 1, month, NULL, revenue FROM priced WHERE year < 2030
)
SELECT
    seller_id, year, month,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(earlier)::DECIMAL(25, 2) AS revenue_ly,
    (coalesce(net_revenue, 0) - revenue_ly) / nullif(revenue_ly, 0) AS revenue_yoy
FROM both_years
GROUP BY seller_id, year, month
