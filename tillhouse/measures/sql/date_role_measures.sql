WITH dated AS (
    SELECT s.*, year(signup_date)::INT AS signup_year, date_trunc('quarter', launch_date)::DATE AS launch_quarter
    FROM sales_lines s
    LEFT JOIN customer_profiles c ON c.customer_id = s.customer_id
    LEFT JOIN product_master p ON p.product_id = s.product_id
)
SELECT
    grouping(signup_year, launch_quarter)::INT AS level, signup_year, launch_quarter,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue, sum(profit)::DECIMAL(25, 2) AS gross_profit,
    count(*) AS units, count(DISTINCT order_id) AS total_orders, count(DISTINCT [customer_id]) AS customers
FROM dated
GROUP BY CUBE (signup_year, launch_quarter)
HAVING count(*) > 0
