SELECT
    sale_date AS full_date, collection, count(*) AS units, count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(25, 2) AS total_revenue
FROM sales_lines
WHERE in_calendar
GROUP BY ALL
