WITH
visible AS (
    SELECT * FROM sales_lines WHERE sale_date BETWEEN DATE '2022-12-20' AND DATE '2027-03-06'
),
best AS (
    SELECT category FROM visible WHERE revenue IS NOT NULL GROUP BY category
    QUALIFY rank() OVER (ORDER BY sum(revenue) DESC) <= 10
)
SELECT best.category, income_segment, count(*) AS units
FROM visible
JOIN best ON best.category IS NOT DISTINCT FROM visible.category
GROUP BY ALL
