SELECT
    category, return_reason AS reason, count(*) AS returned_lines,
    sum(revenue)::DECIMAL(25, 2) AS refund_amount, avg(days_to_return) AS avg_days_to_return
FROM sales_lines
WHERE order_status = 'canceled'
GROUP BY ALL
