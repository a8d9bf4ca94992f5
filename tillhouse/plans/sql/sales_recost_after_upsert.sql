WITH latest AS (
    SELECT product_id, cost_price FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
)
SELECT
    c.product_id, l.product_id IS NULL AS is_new, l.cost_price AS old_cost, c.cost_price AS new_cost,
    count(*) AS line_count,
    sum(profit)::DECIMAL(25, 2) AS old_profit,
    sum(revenue - c.cost_price)::DECIMAL(25, 2) AS new_profit
FROM sales_lines l
JOIN latest c ON c.product_id = l.stated_product_id
WHERE c.cost_price IS DISTINCT FROM l.cost_price
GROUP BY ALL
