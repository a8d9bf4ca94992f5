WITH first_lines AS (
    SELECT order_id, product_id, sku FROM sales_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
)
SELECT
    product_id, sku, count(*) AS review_count,
    count(*) FILTER (review_comment_message <> '') AS written_reviews,
    avg(review_score) AS avg_score, avg((review_score <= 2)::INT) AS low_score_share
FROM order_reviews
JOIN first_lines USING (order_id)
WHERE product_id IS NOT NULL AND review_score BETWEEN 1 AND 5
GROUP BY ALL
