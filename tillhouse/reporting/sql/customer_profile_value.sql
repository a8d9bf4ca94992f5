SELECT
    customer_id, age_group, loyalty_tier, customer_segment,
    count(DISTINCT order_id) AS total_purchases,
    sum(revenue)::DECIMAL(25, 2) AS actual_ltv,
    estimated_clv AS predicted_clv
FROM sales_lines
WHERE customer_id IS NOT NULL
GROUP BY ALL
