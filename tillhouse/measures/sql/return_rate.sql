SELECT
    year(sale_date)::INT AS year, month(sale_date)::INT AS month, customer_segment,
    count(DISTINCT order_id) AS total_orders,
    count(*) FILTER (order_status = 'canceled') AS returned_lines,
    nullif(returned_lines, 0) / total_orders AS return_rate
FROM sales_lines
WHERE in_calendar
GROUP BY 1, 2, 3
