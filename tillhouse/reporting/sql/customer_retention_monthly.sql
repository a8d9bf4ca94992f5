WITH dated AS (
    SELECT customer_id, sale_date, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM sales_lines
    WHERE in_calendar
)
SELECT
    year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    count(DISTINCT customer_id) FILTER (sale_date = first_day) AS new_customers,
    count(DISTINCT customer_id) FILTER (sale_date > first_day) AS returning_customers
FROM dated
GROUP BY ALL
