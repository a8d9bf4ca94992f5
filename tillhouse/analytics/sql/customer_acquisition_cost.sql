WITH events(event_date, accounts, spend) AS (
    SELECT min(sale_date), 1, NULL FROM sales_lines
    WHERE in_calendar AND customer_id IS NOT NULL
    GROUP BY customer_id
    UNION ALL
    SELECT
        start_date, 0,
        CASE WHEN end_date >= start_date THEN daily_spend::DECIMAL(25, 2) * (end_date - start_date) END
    FROM (SELECT DISTINCT * FROM marketing_campaigns)
    WHERE year(start_date) BETWEEN 2022 AND 2030
)
SELECT
    year(event_date)::INT AS year, month(event_date)::INT AS month,
    sum(accounts)::BIGINT AS new_customers,
    coalesce(sum(spend), 0)::DECIMAL(25, 2) AS total_spend,
    total_spend / nullif(new_customers, 0) AS acquisition_cost
FROM events
GROUP BY 1, 2
