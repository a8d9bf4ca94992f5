WITH ranked AS (
    SELECT
        category, sum(revenue)::DECIMAL(25, 2) AS gross_revenue,
        (rank() OVER (ORDER BY sum(revenue) DESC))::INT AS rank
    FROM sales_lines
    WHERE year(sale_date) BETWEEN 2022 AND 2025 AND revenue IS NOT NULL
    GROUP BY category
)
SELECT *, gross_revenue / nullif(sum(gross_revenue) OVER (), 0) AS share
FROM ranked
WHERE rank <= 5
