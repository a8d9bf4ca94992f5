SELECT
    grouping(customer_segment) > 0 AS is_total, customer_segment, gender,
    count(DISTINCT customer_id) AS customers,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(profit)::DECIMAL(25, 2) AS gross_profit
FROM sales_lines
WHERE city = 'Velmora'
GROUP BY GROUPING SETS ((customer_segment, gender), ())
