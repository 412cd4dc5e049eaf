-- DuckDB: each city name of a zip prefix, mapped to the usual one if near it. Edits are counted in
-- bytes here, which is the same for names in Latin letters.
WITH cities AS (
    SELECT
        geolocation_zip_code_prefix AS zip_prefix,
        nullif(trim(regexp_replace(lower(strip_accents(name)), ' +', ' ', 'g'), ' '), '') AS city,
        count(*) AS row_count
    FROM (SELECT *, geolocation_city AS name FROM raw_geolocation)
    WHERE zip_prefix IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT
    zip_prefix,
    city,
    row_count,
    if(levenshtein(city, main_city) <= 2, main_city, city) AS repaired_city,
    repaired_city <> city AS is_repaired
FROM (
    SELECT *, first(city) OVER (PARTITION BY zip_prefix ORDER BY row_count DESC, city) AS main_city
    FROM cities
)
