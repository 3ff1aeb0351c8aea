-- A not-null and a unique check on every landed column, batch by batch.
WITH tried AS (
  SELECT * FROM (VALUES
    ('customer', 'id'), ('customer', 'first_name'), ('customer', 'last_name'), ('customer', 'state_id'), ('customer', 'datetime_created'), ('customer', 'datetime_updated'),
    ('orders', 'order_id'), ('orders', 'customer_id'), ('orders', 'item_id'), ('orders', 'item_name'), ('orders', 'delivered_on'), ('orders', 'datetime_order_placed')) AS c(dataset, column_name),
    (VALUES ('not_null'), ('unique')) AS k("check")
), rows AS (
  SELECT 'customer' AS dataset, 'id' AS column_name, batch_label, id IS NULL AS missing,
         id IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, id) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'customer' AS dataset, 'first_name' AS column_name, batch_label, first_name IS NULL AS missing,
         first_name IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, first_name) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'customer' AS dataset, 'last_name' AS column_name, batch_label, last_name IS NULL AS missing,
         last_name IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, last_name) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'customer' AS dataset, 'state_id' AS column_name, batch_label, state_id IS NULL AS missing,
         state_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, state_id) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'customer' AS dataset, 'datetime_created' AS column_name, batch_label, datetime_created IS NULL AS missing,
         datetime_created IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, datetime_created) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'customer' AS dataset, 'datetime_updated' AS column_name, batch_label, datetime_updated IS NULL AS missing,
         datetime_updated IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, datetime_updated) > 1 AS repeated FROM customer_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'order_id' AS column_name, batch_label, order_id IS NULL AS missing,
         order_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, order_id) > 1 AS repeated FROM order_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'customer_id' AS column_name, batch_label, customer_id IS NULL AS missing,
         customer_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, customer_id) > 1 AS repeated FROM order_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'item_id' AS column_name, batch_label, item_id IS NULL AS missing,
         item_id IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, item_id) > 1 AS repeated FROM order_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'item_name' AS column_name, batch_label, item_name IS NULL AS missing,
         item_name IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, item_name) > 1 AS repeated FROM order_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'delivered_on' AS column_name, batch_label, delivered_on IS NULL AS missing,
         delivered_on IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, delivered_on) > 1 AS repeated FROM order_feed
  UNION ALL
  SELECT 'orders' AS dataset, 'datetime_order_placed' AS column_name, batch_label, datetime_order_placed IS NULL AS missing,
         datetime_order_placed IS NOT NULL AND count(*) OVER (PARTITION BY batch_label, datetime_order_placed) > 1 AS repeated FROM order_feed
), results AS (
  SELECT t.dataset, t.column_name, t."check", r.batch_label,
         CASE WHEN t."check" = 'unique' THEN r.repeated ELSE r.missing END AS unexpected
  FROM tried t LEFT JOIN rows r USING (dataset, column_name)
)
SELECT dataset, column_name, "check", count(batch_label) AS row_count,
       count(*) FILTER (unexpected) AS unexpected_count,
       coalesce(list_sort(list(DISTINCT batch_label) FILTER (unexpected)), []) AS failed_batches,
       EXISTS (SELECT 1 FROM expectation_suites s WHERE s.suite = results.dataset
               AND s.column_name = results.column_name AND s.expectation_type = results."check") AS configured
FROM results GROUP BY dataset, column_name, "check"
