WITH
dates(role, member_date) AS (
    SELECT 'signup', signup_date FROM customer_profiles
    UNION ALL SELECT 'launch', launch_date FROM product_master
    UNION ALL SELECT 'campaign_start', min(start_date) FROM marketing_campaigns GROUP BY campaign_id
    UNION ALL SELECT 'campaign_end', min(end_date) FROM marketing_campaigns GROUP BY campaign_id
),
days AS (
    SELECT role, unnest(generate_series(
        make_date(year(min(member_date)), 1, 1),
        make_date(year(max(member_date)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM dates
    GROUP BY role
),
levels AS (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS level FROM days)
SELECT
    levels.role, level, date_trunc(level, d)::DATE AS period_start,
    CASE level
        WHEN 'year' THEN year(d)::VARCHAR
        WHEN 'quarter' THEN 'Qtr ' || quarter(d)
        WHEN 'month' THEN monthname(d)
        ELSE day(d)::VARCHAR
    END AS label,
    count(member_date) AS members
FROM levels
LEFT JOIN dates ON dates.role = levels.role AND member_date = d
GROUP BY ALL
