SELECT
    grouping(category) > 0 AS is_total, category,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(profit)::DECIMAL(25, 2) AS gross_profit,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS units,
    (sum(revenue) FILTER (year(sale_date) = 2025))::DECIMAL(25, 2) AS ytd_revenue
FROM sales_lines
WHERE year(sale_date) BETWEEN 2022 AND 2025
GROUP BY GROUPING SETS ((category), ())
