-- DuckDB: the redeliveries, late changes and misfitting operations of each batch.
WITH changes AS (
    SELECT
        *,
        coalesce(lag(op) OVER (PARTITION BY customer_id ORDER BY change_seq), 'D') <> 'D'
            AS was_live,
        min(batch_no) OVER (PARTITION BY customer_id ORDER BY change_seq DESC) < batch_no AS is_late
    FROM (SELECT *, count(*) AS deliveries FROM raw_customer_feed GROUP BY ALL)
)
SELECT
    batch_no,
    sum(deliveries)::BIGINT AS row_count,
    count(*) AS change_count,
    count(*) FILTER (WHERE op = 'I') AS insert_count,
    count(*) FILTER (WHERE op = 'U') AS update_count,
    count(*) FILTER (WHERE op = 'D') AS delete_count,
    count(*) FILTER (WHERE is_late) AS late_changes,
    count(*) FILTER (WHERE op = 'I' AND was_live) AS inserts_on_live,
    count(*) FILTER (WHERE op IN ('U', 'D') AND NOT was_live) AS changes_on_absent
FROM changes
GROUP BY batch_no
