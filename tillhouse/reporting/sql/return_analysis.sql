SELECT product_id, count(*) AS total_returns, sum(revenue)::DECIMAL(25, 2) AS refund_amount
FROM sales_lines
WHERE order_status = 'canceled'
GROUP BY ALL
