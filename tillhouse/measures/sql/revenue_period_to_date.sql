WITH
daily AS (
    SELECT category, sale_date, sum(revenue) AS revenue FROM sales_lines
    WHERE in_calendar AND revenue IS NOT NULL
    GROUP BY category, sale_date
),
days AS (
    SELECT
        category,
        unnest(generate_series(min(sale_date), make_date(year(sale_date), 12, 31), INTERVAL 1 DAY))::DATE
            AS full_date
    FROM daily
    GROUP BY category, year(sale_date)
)
SELECT
    days.category, full_date, revenue::DECIMAL(25, 2) AS net_revenue,
    (sum(revenue) OVER this_month)::DECIMAL(25, 2) AS mtd_revenue,
    (sum(revenue) OVER this_year)::DECIMAL(25, 2) AS ytd_revenue
FROM days
LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM days.category AND sale_date = full_date
WINDOW
    this_month AS (PARTITION BY days.category, date_trunc('month', full_date) ORDER BY full_date),
    this_year AS (PARTITION BY days.category, year(full_date) ORDER BY full_date)
