SELECT
    customer_segment,
    sum(revenue)::DECIMAL(25, 2) AS net_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) / sum(count(DISTINCT customer_id)) OVER () AS customer_share
FROM sales_lines
WHERE city = 'Velmora'
GROUP BY customer_segment
