WITH marked AS (
    SELECT
        *,
        sale_date BETWEEN DATE '2022-12-20' AND DATE '2027-03-06' AS is_visible,
        sale_date BETWEEN DATE '2022-01-01' AND DATE '2026-03-06' AS is_prior
    FROM sales_lines
)
SELECT
    (sum(revenue) FILTER (is_visible))::DECIMAL(25, 2) AS gross_revenue,
    (sum(revenue) FILTER (is_prior))::DECIMAL(25, 2) AS revenue_ly,
    count(DISTINCT order_id) FILTER (is_visible) AS total_orders,
    count(*) FILTER (is_visible) AS units
FROM marked
