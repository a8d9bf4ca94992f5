SELECT preferred_channel, income_segment, count(DISTINCT order_id) AS total_orders
FROM sales_lines
WHERE city = 'Velmora'
GROUP BY ALL
