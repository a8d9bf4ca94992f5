SELECT
    count(*) AS sales_rows,
    coalesce(sum(revenue), 0)::DECIMAL(25, 2) AS total_net_sales,
    (SELECT coalesce(sum(daily_spend), 0) FROM marketing_campaigns)::DECIMAL(25, 2)
        AS total_marketing_spend,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) - count(customer_id) AS orphaned_customers,
    count(*) - count(product_id) AS orphaned_products,
    count(*) - count(sale_date) AS missing_dates
FROM sales_lines
