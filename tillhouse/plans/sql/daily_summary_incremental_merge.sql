SELECT
    sale_date AS full_date, count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(25, 2) AS total_revenue,
    sum(profit)::DECIMAL(25, 2) AS total_profit,
    max(CASE
        WHEN export_date < DATE '2019-01-01' THEN 1
        WHEN export_date <= DATE '2019-03-31' THEN 2
        ELSE 3
    END) AS last_batch
FROM sales_lines
WHERE in_calendar
GROUP BY ALL
