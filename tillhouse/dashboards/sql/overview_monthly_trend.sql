SELECT
    month(sale_date)::INT AS month,
    sum(revenue)::DECIMAL(25, 2) AS gross_revenue,
    (sum(revenue) - sum(revenue) FILTER (year(sale_date) <= 2024))
        / nullif(sum(revenue) FILTER (year(sale_date) <= 2024), 0) AS revenue_yoy,
    sum(profit)::DECIMAL(25, 2) AS gross_profit,
    count(DISTINCT [customer_id]) AS customers
FROM sales_lines
WHERE year(sale_date) BETWEEN 2022 AND 2025
GROUP BY 1
