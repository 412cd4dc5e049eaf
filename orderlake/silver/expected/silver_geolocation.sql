-- DuckDB: the median location and commonest state of each zip prefix.
WITH usable AS (
    SELECT
        lpad(nullif(regexp_extract(trim(zip, ' '), '^([0-9]{1,5})(-|$)', 1), ''), 5, '0')
            AS zip_prefix,
        geolocation_lat AS lat,
        geolocation_lng AS lng,
        nullif(upper(trim(geolocation_state, ' ')), '') AS state
    FROM (SELECT *, geolocation_zip_code_prefix AS zip FROM raw_geolocation)
    WHERE zip_prefix IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)
),
located AS (
    SELECT
        zip_prefix,
        sum(n)::BIGINT AS row_count,
        count(*) AS point_count,
        median(lat) AS latitude,
        median(lng) AS longitude
    FROM (SELECT zip_prefix, lat, lng, count(*) AS n FROM usable GROUP BY ALL)
    GROUP BY zip_prefix
),
states AS (
    SELECT zip_prefix, state FROM usable WHERE state IS NOT NULL
    GROUP BY zip_prefix, state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) = 1
)
SELECT * FROM located LEFT JOIN states USING (zip_prefix)
