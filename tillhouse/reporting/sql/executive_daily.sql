SELECT
    sale_date AS full_date,
    sum(revenue)::DECIMAL(25, 2) AS daily_gross_revenue,
    sum(revenue)::DECIMAL(25, 2) AS daily_net_revenue,
    sum(profit)::DECIMAL(25, 2) AS daily_profit,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS units_sold
FROM sales_lines
WHERE in_calendar
GROUP BY ALL
