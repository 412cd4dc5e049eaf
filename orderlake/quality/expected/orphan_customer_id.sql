-- DuckDB: the number of customer ids in the orders that no customer has.
SELECT count(*) AS orphan_customer_id
FROM (SELECT DISTINCT customer_id FROM raw_orders) o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
