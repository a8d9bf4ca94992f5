WITH dated AS (
    SELECT category, year(sale_date)::INT AS year, month(sale_date)::INT AS month, customer_id
    FROM sales_lines
    WHERE in_calendar AND customer_id IS NOT NULL
)
SELECT category, year, month, count(*) AS units, count(DISTINCT customer_id) AS customers
FROM dated
GROUP BY category, ROLLUP (year, month)
