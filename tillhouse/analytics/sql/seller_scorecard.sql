WITH scores AS (
    SELECT stated_seller_id AS seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT stated_seller_id, order_id FROM sales_lines)
    JOIN order_reviews USING (order_id)
    GROUP BY ALL
)
SELECT
    seller_id, count(order_id) AS units, count(DISTINCT order_id) AS total_orders,
    sum(revenue)::DECIMAL(25, 2) AS total_revenue,
    count(*) FILTER (order_status = 'canceled') AS returned_lines,
    count(*) FILTER (actual_days > estimated_days) AS late_lines,
    score AS avg_review_score
FROM sellers
LEFT JOIN scores USING (seller_id)
LEFT JOIN sales_lines ON stated_seller_id = seller_id
GROUP BY seller_id, score
