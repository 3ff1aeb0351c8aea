-- Check results recorded by a gated replay: bronze checks for every batch, silver checks
-- for batches passing bronze, gold checks for batches passing silver.
WITH bronze_pass AS (
  SELECT c.batch_label
  FROM batch_calendar c
  WHERE NOT EXISTS (SELECT 1 FROM customer_feed f WHERE f.batch_label = c.batch_label AND f.id IS NULL)
    AND NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.batch_label = c.batch_label AND o.order_id IS NOT NULL
                    GROUP BY o.order_id HAVING count(*) > 1)
), usable AS (
  SELECT f.* FROM customer_feed f JOIN bronze_pass p ON p.batch_label = f.batch_label
  WHERE f.id IS NOT NULL AND f.datetime_updated IS NOT NULL
), ord AS (
  SELECT o.* FROM order_feed o JOIN bronze_pass p ON p.batch_label = o.batch_label
), known_time AS (
  SELECT k.customer_id, k.batch_label, max(u.datetime_updated) AS t
  FROM (SELECT DISTINCT customer_id, batch_label FROM ord WHERE customer_id IS NOT NULL) k
  JOIN usable u ON u.id = k.customer_id AND u.batch_label <= k.batch_label
  GROUP BY k.customer_id, k.batch_label
), known_ranked AS (
  SELECT a.customer_id, a.batch_label, u.state_id,
         row_number() OVER (PARTITION BY a.customer_id, a.batch_label ORDER BY u.batch_label DESC) AS rn
  FROM known_time a
  JOIN usable u ON u.id = a.customer_id AND u.datetime_updated = a.t AND u.batch_label <= a.batch_label
), mart AS (
  SELECT o.batch_label, CAST(o.delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date, a.state_id
  FROM ord o LEFT JOIN known_ranked a
    ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label AND a.rn = 1
  GROUP BY 1, 2, 3
), order_dups AS (
  SELECT batch_label, order_id, count(*) AS n FROM order_feed GROUP BY 1, 2
), results AS (
  SELECT c.batch_label, 'bronze' AS layer, 'customer' AS dataset, 'not_null' AS "check", 'id' AS column_name,
         (SELECT count(*) FROM customer_feed f WHERE f.batch_label = c.batch_label) AS row_count,
         (SELECT count(*) FROM customer_feed f WHERE f.batch_label = c.batch_label AND f.id IS NULL) AS unexpected_count
  FROM batch_calendar c
  UNION ALL
  SELECT c.batch_label, 'bronze', 'orders', 'unique', 'order_id',
         (SELECT count(*) FROM order_feed f WHERE f.batch_label = c.batch_label),
         (SELECT coalesce(sum(n), 0) FROM order_dups d
           WHERE d.batch_label = c.batch_label AND d.order_id IS NOT NULL AND d.n > 1)
  FROM batch_calendar c
  UNION ALL
  SELECT p.batch_label, 'silver', 'dim_customer', 'not_null', 'id',
         (SELECT count(DISTINCT (u.id, u.datetime_updated)) FROM usable u WHERE u.batch_label <= p.batch_label), 0
  FROM bronze_pass p
  UNION ALL
  SELECT p.batch_label, 'silver', 'fct_orders', 'unique', 'order_id',
         (SELECT count(*) FROM order_feed f WHERE f.batch_label = p.batch_label), 0
  FROM bronze_pass p
  UNION ALL
  SELECT p.batch_label, 'gold', 'sales_mart', 'not_null', 'state_id',
         (SELECT count(*) FROM mart m WHERE m.batch_label = p.batch_label),
         (SELECT count(*) FROM mart m WHERE m.batch_label = p.batch_label AND m.state_id IS NULL)
  FROM bronze_pass p
)
SELECT batch_label, layer, dataset, "check", column_name, row_count::BIGINT AS row_count,
       unexpected_count::BIGINT AS unexpected_count, unexpected_count = 0 AS success
FROM results
