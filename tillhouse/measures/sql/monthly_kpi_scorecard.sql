WITH
dated AS (SELECT *, date_trunc('month', sale_date) AS month_start FROM sales_lines WHERE in_calendar),
sold AS (
    SELECT
        month_start, sum(revenue)::DECIMAL(25, 2) AS revenue, sum(profit)::DECIMAL(25, 2) AS profit,
        count(*) AS lines, count(DISTINCT order_id) AS orders,
        count(DISTINCT [customer_id]) AS accounts,
        count(*) FILTER (order_status = 'canceled') AS returned
    FROM dated
    GROUP BY ALL
),
repeaters AS (
    SELECT month_start, customer_unique_id FROM dated WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT order_id) > 1
)
SELECT
    year(m)::INT AS year, month(m)::INT AS month, s.revenue AS gross_revenue,
    s.revenue AS net_revenue, s.profit AS gross_profit, coalesce(s.lines, 0) AS units,
    coalesce(s.orders, 0) AS total_orders, coalesce(s.accounts, 0) AS customers,
    coalesce(s.revenue / s.orders, 0) AS average_order_value,
    coalesce(s.profit / nullif(s.revenue, 0), 0) AS profit_margin,
    coalesce(s.orders / s.accounts, 0) AS purchase_frequency,
    s.revenue / s.lines AS average_selling_price,
    s.revenue AS mtd_revenue,
    (sum(s.revenue) OVER so_far)::DECIMAL(25, 2) AS ytd_revenue,
    ly.revenue AS revenue_ly,
    (coalesce(s.revenue, 0) - ly.revenue) / nullif(ly.revenue, 0) AS revenue_yoy,
    nullif(s.returned, 0) / s.orders AS return_rate,
    (SELECT nullif(count(*), 0) FROM repeaters r WHERE r.month_start = m) AS repeat_customers
FROM generate_series(DATE '2022-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) months(m)
LEFT JOIN sold s ON s.month_start = m
LEFT JOIN sold ly ON ly.month_start = m - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY year(m) ORDER BY m)
QUALIFY sum(s.lines) OVER so_far > 0 OR ly.lines > 0
