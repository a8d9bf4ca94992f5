SELECT
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders,
    sum(profit)::DECIMAL(25, 2) AS gross_profit,
    (sum(revenue) FILTER (year(sale_date) = 2025))::DECIMAL(25, 2) AS ytd_revenue,
    count(*) AS units
FROM sales_lines
WHERE year(sale_date) BETWEEN 2022 AND 2025
