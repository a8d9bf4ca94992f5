WITH costed AS (
    SELECT DISTINCT *, daily_spend::DECIMAL(25, 2) * (end_date - start_date) AS spent
    FROM marketing_campaigns
)
SELECT
    channel, campaign_type, count(*) AS campaigns,
    sum(spent)::DECIMAL(25, 2) AS total_spend,
    sum(revenue_generated)::DECIMAL(25, 2) AS revenue,
    sum(costed.conversions)::BIGINT AS conversions,
    revenue / total_spend AS roas,
    total_spend / nullif(sum(costed.conversions), 0) AS cpa
FROM costed
WHERE spent > 0 AND revenue_generated IS NOT NULL AND costed.conversions IS NOT NULL
GROUP BY channel, campaign_type
