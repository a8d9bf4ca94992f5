SELECT
    customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_unique_id,
    gender, age,
    CASE
        WHEN age BETWEEN 18 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 45 THEN '36-45'
        WHEN age BETWEEN 46 AND 55 THEN '46-55'
        WHEN age BETWEEN 56 AND 100 THEN '55+'
    END AS age_group,
    income_segment, city, state, country, loyalty_tier, signup_date, preferred_channel,
    customer_segment, estimated_clv
FROM customer_profiles
