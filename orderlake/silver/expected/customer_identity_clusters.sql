-- DuckDB: the accounts connected through person ids and browsers.
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT customer_id, 'person ' || customer_unique_id AS link FROM raw_customers
    UNION
    SELECT customer_id, 'browser ' || visitor_id FROM raw_web_events
),
edges AS (
    SELECT customer_id AS member, min(customer_id) OVER (PARTITION BY link) AS hub
    FROM links
    JOIN accounts USING (customer_id)
    WHERE link IS NOT NULL
),
neighbours (here, there) AS (SELECT member, hub FROM edges UNION SELECT hub, member FROM edges),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT there, origin FROM reached JOIN neighbours ON here = customer_id WHERE origin < there
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
