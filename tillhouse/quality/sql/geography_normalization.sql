WITH agreed AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city, geolocation_state
    FROM geolocation
    WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY zip ORDER BY count(*) DESC, geolocation_city, geolocation_state
    ) = 1
)
SELECT
    customer_id, coalesce(geolocation_city, c.city) AS city,
    coalesce(geolocation_state, c.state) AS state, zip IS NOT NULL AS matched,
    zip IS NOT NULL AND (
        geolocation_city IS DISTINCT FROM c.city OR geolocation_state IS DISTINCT FROM c.state
    ) AS changed
FROM customer_profiles c
LEFT JOIN agreed ON zip = customer_zip_code_prefix
