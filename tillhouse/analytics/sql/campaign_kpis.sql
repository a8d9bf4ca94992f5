SELECT DISTINCT
    campaign_id, (end_date - start_date)::INT AS days,
    (daily_spend::DECIMAL(25, 2) * days)::DECIMAL(25, 2) AS total_spend,
    total_spend / nullif(clicks, 0) AS cpc,
    100::BIGINT * clicks / nullif(impressions, 0) AS ctr,
    100::BIGINT * conversions / nullif(clicks, 0) AS conversion_rate,
    CASE
        WHEN revenue_generated IS NULL OR total_spend IS NULL THEN NULL
        WHEN total_spend > 0 THEN revenue_generated / total_spend
        ELSE 0
    END AS roas,
    total_spend / CASE WHEN conversions <= 0 THEN 1 ELSE conversions END AS cpa
FROM marketing_campaigns
