SELECT
    sku, brand, collection, count(*) AS total_units_sold,
    sum(revenue)::DECIMAL(25, 2) AS total_revenue,
    sum(profit)::DECIMAL(25, 2) AS total_profit,
    avg(margin)::DOUBLE AS avg_margin
FROM sales_lines
WHERE product_id IS NOT NULL
GROUP BY ALL
