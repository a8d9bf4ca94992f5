SELECT DISTINCT review_id, order_id, review_score >= 3 AS is_positive
FROM order_reviews
WHERE review_score BETWEEN 1 AND 5
    AND review_comment_message IS NOT NULL
    AND review_creation_date >= DATE '2018-07-01'
