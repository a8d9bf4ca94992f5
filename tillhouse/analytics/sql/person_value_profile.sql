WITH
people AS (
    SELECT customer_unique_id, count(*) AS accounts FROM customer_profiles
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
),
orders AS (
    SELECT order_id, customer_unique_id FROM shop_orders JOIN customer_profiles USING (customer_id)
),
bought AS (
    SELECT
        customer_unique_id, count(DISTINCT order_id) AS purchases, sum(revenue) AS spent,
        sum(revenue) FILTER (order_status = 'canceled') AS refunded
    FROM sales_lines
    GROUP BY ALL
),
paid AS (
    SELECT customer_unique_id, sum(20 * payment_value) AS amount
    FROM orders JOIN order_payments USING (order_id)
    GROUP BY ALL
),
reviewed AS (
    SELECT customer_unique_id, count(*) AS reviews, avg(review_score) AS score
    FROM orders JOIN order_reviews USING (order_id)
    GROUP BY ALL
)
SELECT
    customer_unique_id, accounts, coalesce(purchases, 0) AS total_purchases,
    coalesce(spent, 0)::DECIMAL(25, 2) AS lifetime_value,
    coalesce(refunded, 0)::DECIMAL(25, 2) AS refund_amount,
    coalesce(amount, 0)::DECIMAL(25, 2) AS total_paid,
    coalesce(reviews, 0) AS review_count, score AS avg_review_score
FROM people
LEFT JOIN bought USING (customer_unique_id)
LEFT JOIN paid USING (customer_unique_id)
LEFT JOIN reviewed USING (customer_unique_id)
