WITH best_names AS (
    SELECT product_category_name, category, count(*) AS lines
    FROM sales_lines
    WHERE year(sale_date) BETWEEN 2022 AND 2025
    GROUP BY product_category_name, category
    QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
)
SELECT category, sum(lines)::BIGINT AS units FROM best_names GROUP BY ALL
