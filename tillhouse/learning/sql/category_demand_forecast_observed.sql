WITH months AS (
    SELECT *, make_date(2027, unnest([1, 2, 3, 4, 5, 6]), 1) AS month_start
    FROM sales_lines
    WHERE in_calendar
)
SELECT
    category, month_start,
    count(*) FILTER (date_trunc('month', sale_date) = month_start) AS actual_units,
    count(*) FILTER (date_trunc('month', sale_date) = month_start - INTERVAL 1 YEAR) AS last_year_units
FROM months
GROUP BY category, month_start
HAVING min(sale_date) <= DATE '2026-12-31'
