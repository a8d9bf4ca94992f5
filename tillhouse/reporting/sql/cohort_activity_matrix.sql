WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS month_start
    FROM sales_lines
    WHERE in_calendar AND customer_id IN (
        SELECT customer_id FROM sales_lines GROUP BY ALL HAVING min(date_sk) >= 20220101
    )
)
SELECT
    year(cohort.month_start)::INT AS cohort_year, month(cohort.month_start)::INT AS cohort_month,
    date_diff('month', cohort.month_start, other.month_start)::INT AS months_since,
    count(*) AS retained_customers
FROM active cohort
JOIN active other USING (customer_id)
GROUP BY ALL
