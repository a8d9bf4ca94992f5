SELECT DISTINCT
    order_id, order_item_id, stated_customer_id AS customer_id, stated_product_id AS product_id,
    date_sk, revenue AS net_sales, profit
FROM sales_lines
