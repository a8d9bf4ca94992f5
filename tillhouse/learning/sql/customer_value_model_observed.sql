SELECT
    customer_id,
    coalesce(sum(revenue) FILTER (sale_date <= DATE '2026-06-30'), 0)::DECIMAL(25, 2) AS past_revenue,
    coalesce(sum(revenue) FILTER (sale_date > DATE '2026-06-30'), 0)::DECIMAL(25, 2) AS actual_revenue
FROM sales_lines
WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2022-01-01' AND DATE '2027-06-30'
GROUP BY customer_id
HAVING min(sale_date) <= DATE '2026-06-30'
