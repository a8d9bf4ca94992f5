SELECT
    grouping(customer_segment) > 0 AS is_total, customer_segment, loyalty_tier,
    count(*) AS units,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(profit)::DECIMAL(25, 2) AS gross_profit
FROM sales_lines
WHERE sale_date BETWEEN DATE '2022-12-20' AND DATE '2027-03-06'
GROUP BY GROUPING SETS ((customer_segment, loyalty_tier), ())
