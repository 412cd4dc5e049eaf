-- Per table, the personal values of closed accounts and those that remain.
WITH closed AS (
    SELECT customer_id FROM raw_customer_feed
    GROUP BY customer_id HAVING arg_max(op, change_seq) = 'D'
),
closed_orders AS (SELECT order_id FROM raw_orders JOIN closed USING (customer_id)),
marked (table_name, is_closed, n_values) AS (
    SELECT 'raw_customer_feed', customer_id IN (FROM closed),
        list_count([customer_zip_code_prefix, customer_city, customer_state])
    FROM raw_customer_feed
    UNION ALL
    SELECT 'raw_customers', customer_id IN (FROM closed),
        list_count([customer_zip_code_prefix, customer_city, customer_state, customer_unique_id])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_web_events', customer_id IN (FROM closed), list_count([visitor_id, payload])
    FROM raw_web_events
    UNION ALL
    SELECT 'raw_order_reviews', order_id IN (FROM closed_orders),
        list_count([review_comment_title, review_comment_message])
    FROM raw_order_reviews
),
names (table_name) AS (
    VALUES ('raw_customer_feed'), ('raw_customers'), ('raw_web_events'), ('raw_order_reviews')
)
SELECT table_name, count(n_values) AS row_count, count(*) FILTER (is_closed) AS matched_rows,
    coalesce(sum(n_values) FILTER (is_closed), 0)::BIGINT AS erased_values,
    coalesce(sum(n_values) FILTER (is_closed IS NOT TRUE), 0)::BIGINT AS remaining_values
FROM names LEFT JOIN marked USING (table_name)
GROUP BY table_name
