SELECT
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(revenue) / nullif(count(DISTINCT order_id), 0), 0) AS average_order_value,
    sum(profit)::DECIMAL(25, 2) AS gross_profit,
    count(DISTINCT order_id) AS total_orders
FROM sales_lines
WHERE city = 'Velmora'
