SELECT DISTINCT
    campaign_id, dense_rank() OVER (ORDER BY campaign_id) AS campaign_sk,
    campaign_name, channel, campaign_type, start_date, end_date
FROM marketing_campaigns
