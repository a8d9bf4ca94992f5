SELECT age_group, loyalty_tier, count(DISTINCT customer_id) AS customers
FROM sales_lines
WHERE city = 'Velmora'
GROUP BY ALL
