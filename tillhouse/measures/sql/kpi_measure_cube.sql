WITH dated AS (SELECT *, year(sale_date)::INT AS year FROM sales_lines WHERE in_calendar)
SELECT
    grouping(year, category, customer_segment)::INT AS level, year, category, customer_segment,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(profit)::DECIMAL(25, 2) AS gross_profit,
    count(*) AS units,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT [customer_id]) AS customers,
    coalesce(net_revenue / total_orders, 0) AS average_order_value,
    coalesce(gross_profit / nullif(net_revenue, 0), 0) AS profit_margin,
    total_orders / customers AS purchase_frequency,
    net_revenue / units AS average_selling_price
FROM dated
GROUP BY CUBE (year, category, customer_segment)
HAVING count(*) > 0
