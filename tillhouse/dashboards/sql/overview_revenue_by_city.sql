SELECT city, sum(revenue)::DECIMAL(25, 2) AS net_revenue
FROM sales_lines
WHERE year(sale_date) BETWEEN 2022 AND 2025 AND revenue IS NOT NULL
GROUP BY ALL
