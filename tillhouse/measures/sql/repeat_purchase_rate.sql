WITH
dated AS (
    SELECT customer_unique_id, order_id, year(sale_date)::INT AS year FROM sales_lines
    WHERE in_calendar AND customer_unique_id IS NOT NULL
),
people AS (
    SELECT year, count(DISTINCT order_id) AS orders FROM dated
    GROUP BY GROUPING SETS ((customer_unique_id, year), (customer_unique_id))
)
SELECT
    year, count(*) AS buyers, nullif(count(*) FILTER (orders > 1), 0) AS repeat_customers,
    repeat_customers / buyers AS repeat_purchase_rate
FROM people
GROUP BY year
