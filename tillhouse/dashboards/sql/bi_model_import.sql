SELECT
    order_id, order_item_id, CASE WHEN in_calendar THEN sale_date END AS full_date,
    customer_unique_id, city, customer_segment, loyalty_tier, income_segment, supplier,
    product_category_name, category, revenue AS net_sales, profit
FROM sales_lines
