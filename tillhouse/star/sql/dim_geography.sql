SELECT
    geolocation_zip_code_prefix AS zip_code,
    dense_rank() OVER (ORDER BY geolocation_zip_code_prefix) AS geography_sk,
    geolocation_city AS city, geolocation_state AS state
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geo_seq) = 1
