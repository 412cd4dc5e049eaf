-- DuckDB: each seller's standardized address, checked against the map points.
WITH sellers AS (
    SELECT
        seller_id,
        lpad(nullif(regexp_extract(trim(zip, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0')
            AS zip_prefix,
        nullif(upper(trim(seller_state, ' ')), '') AS state
    FROM (SELECT *, seller_zip_code_prefix AS zip FROM raw_sellers)
),
mapped AS (
    SELECT
        lpad(nullif(regexp_extract(trim(zip, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0')
            AS zip_prefix,
        nullif(upper(trim(geolocation_state, ' ')), '') AS reference_state,
        count(*) AS points
    FROM (SELECT *, geolocation_zip_code_prefix AS zip FROM raw_geolocation)
    WHERE reference_state IS NOT NULL
    GROUP BY zip_prefix, reference_state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY points DESC, reference_state) = 1
)
SELECT
    sellers.*,
    reference_state,
    CASE
        WHEN zip_prefix IS NULL THEN 'bad_zip'
        WHEN reference_state IS NULL THEN 'unknown_zip'
        WHEN state IS NULL THEN 'missing_state'
        WHEN state <> reference_state THEN 'state_conflict'
        ELSE 'ok'
    END AS address_check
FROM sellers
LEFT JOIN mapped USING (zip_prefix)
