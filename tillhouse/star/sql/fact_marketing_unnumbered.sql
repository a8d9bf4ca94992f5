-- The rates use whole-number arithmetic, because DuckDB divides decimals as doubles.
WITH campaigns AS (
    SELECT
        *,
        (daily_spend * 100)::HUGEINT * (end_date - start_date) AS total_cents,
        (revenue_generated * 100)::HUGEINT AS revenue_cents
    FROM marketing_campaigns
)
SELECT
    dense_rank() OVER (ORDER BY campaign_id) AS campaign_sk,
    coalesce(strftime(start_date, '%Y%m%d')::INT, -1) AS date_sk,
    daily_spend AS spend, impressions, clicks,
    (sign(clicks) * sign(impressions) * 0.01
        * ((abs(clicks)::HUGEINT * 20000 // nullif(abs(impressions), 0) + 1) // 2)
    )::DECIMAL(25, 2) AS ctr,
    conversions, revenue_generated AS revenue,
    CASE
        WHEN revenue_cents IS NULL OR total_cents IS NULL THEN NULL
        WHEN total_cents <= 0 THEN 0
        ELSE sign(revenue_cents) * 0.01 * ((abs(revenue_cents) * 200 // total_cents + 1) // 2)
    END::DECIMAL(25, 2) AS roas,
    CASE
        WHEN conversions <= 0 THEN total_cents * 0.01
        ELSE sign(total_cents) * 0.01 * ((abs(total_cents) * 2 // conversions + 1) // 2)
    END::DECIMAL(25, 2) AS cpa
FROM campaigns
