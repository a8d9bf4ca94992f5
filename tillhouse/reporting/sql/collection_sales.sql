SELECT collection, sum(revenue)::DECIMAL(25, 2) AS total_revenue
FROM sales_lines
WHERE product_id IS NOT NULL
GROUP BY ALL
