WITH RECURSIVE
ties AS (
    SELECT 'person ' || customer_unique_id AS tie, customer_id FROM customer_profiles
    UNION
    SELECT 'review ' || review_id, customer_id
    FROM order_reviews JOIN shop_orders USING (order_id) JOIN customer_profiles USING (customer_id)
),
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM ties a JOIN ties b USING (tie)),
reachable(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM customer_profiles
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = relative
)
SELECT customer_id, min(relative) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY ALL
