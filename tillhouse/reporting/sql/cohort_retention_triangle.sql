WITH
dated AS (
    SELECT
        customer_unique_id, sale_date,
        min(sale_date) OVER (PARTITION BY customer_unique_id) AS first_day
    FROM sales_lines
    WHERE in_calendar AND customer_unique_id IS NOT NULL
),
cells AS (
    SELECT
        year(first_day)::INT AS cohort_year, month(first_day)::INT AS cohort_month,
        date_diff('month', first_day, sale_date)::INT AS months_since,
        count(DISTINCT customer_unique_id) AS retained_customers
    FROM dated
    GROUP BY ALL
)
SELECT
    cells.*, opening.retained_customers AS cohort_size,
    cells.retained_customers / opening.retained_customers AS retention_rate
FROM cells
JOIN cells opening USING (cohort_year, cohort_month)
WHERE opening.months_since = 0
