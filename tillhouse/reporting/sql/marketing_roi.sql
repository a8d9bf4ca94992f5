WITH campaigns AS (
    SELECT
        campaign_id, sum(daily_spend)::DECIMAL(25, 2) AS spend,
        sum(revenue_generated)::DECIMAL(25, 2) AS revenue
    FROM marketing_campaigns
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN spend > 0
        THEN sign(revenue) * 0.01
            * ((abs(revenue * 100)::HUGEINT * 200 // (spend * 100)::HUGEINT + 1) // 2)
        ELSE 0
    END::DECIMAL(25, 2) AS roas
FROM campaigns
