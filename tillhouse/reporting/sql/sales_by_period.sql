SELECT
    grain, date_trunc(grain, sale_date)::DATE AS period_start,
    count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(25, 2) AS total_revenue,
    sum(profit)::DECIMAL(25, 2) AS total_profit
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM sales_lines WHERE in_calendar)
GROUP BY ALL
