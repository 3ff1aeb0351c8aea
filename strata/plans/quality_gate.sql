-- Per batch and layer: whether every check of the layer's suites passes, and the failed
-- checks as suite.expectation_type.column_name in ascending order.
WITH results AS (
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), known_time AS (
  SELECT k.customer_id, k.batch_label, max(u.datetime_updated) AS t
  FROM (SELECT DISTINCT customer_id, batch_label FROM order_feed WHERE customer_id IS NOT NULL) k
  JOIN usable u ON u.id = k.customer_id AND u.batch_label <= k.batch_label
  GROUP BY k.customer_id, k.batch_label
), known_ranked AS (
  SELECT a.customer_id, a.batch_label, a.t, u.state_id,
         row_number() OVER (PARTITION BY a.customer_id, a.batch_label ORDER BY u.batch_label DESC) AS rn
  FROM known_time a
  JOIN usable u ON u.id = a.customer_id AND u.datetime_updated = a.t AND u.batch_label <= a.batch_label
), known AS (
  SELECT * FROM known_ranked WHERE rn = 1
), mart AS (
  SELECT o.batch_label, CAST(o.delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date, a.state_id,
         count(*) AS num_orders
  FROM order_feed o LEFT JOIN known a ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label
  GROUP BY 1, 2, 3
), dim AS (
  SELECT c.batch_label, count(DISTINCT (u.id, u.datetime_updated)) AS n
  FROM batch_calendar c LEFT JOIN usable u ON u.batch_label <= c.batch_label
  GROUP BY c.batch_label
), order_dups AS (
  SELECT batch_label, order_id, count(*) AS n FROM order_feed GROUP BY 1, 2
), per_check AS (
  SELECT c.batch_label, 'customer' AS dataset, 'not_null' AS "check", 'id' AS column_name,
         (SELECT count(*) FROM customer_feed f WHERE f.batch_label = c.batch_label) AS row_count,
         (SELECT count(*) FROM customer_feed f WHERE f.batch_label = c.batch_label AND f.id IS NULL) AS unexpected_count
  FROM batch_calendar c
  UNION ALL
  SELECT c.batch_label, 'orders', 'unique', 'order_id',
         (SELECT count(*) FROM order_feed f WHERE f.batch_label = c.batch_label),
         (SELECT coalesce(sum(n), 0) FROM order_dups d WHERE d.batch_label = c.batch_label
                 AND d.order_id IS NOT NULL AND d.n > 1)
  FROM batch_calendar c
  UNION ALL
  SELECT c.batch_label, 'dim_customer', 'not_null', 'id', d.n, 0
  FROM batch_calendar c JOIN dim d ON d.batch_label = c.batch_label
  UNION ALL
  SELECT c.batch_label, 'fct_orders', 'unique', 'order_id',
         (SELECT count(*) FROM order_feed f WHERE f.batch_label = c.batch_label),
         (SELECT coalesce(sum(n), 0) FROM order_dups d WHERE d.batch_label = c.batch_label
                 AND d.order_id IS NOT NULL AND d.n > 1)
  FROM batch_calendar c
  UNION ALL
  SELECT c.batch_label, 'sales_mart', 'not_null', 'state_id',
         (SELECT count(*) FROM mart m WHERE m.batch_label = c.batch_label),
         (SELECT count(*) FROM mart m WHERE m.batch_label = c.batch_label AND m.state_id IS NULL)
  FROM batch_calendar c
)
SELECT batch_label, dataset, "check", column_name, row_count::BIGINT AS row_count,
       unexpected_count::BIGINT AS unexpected_count, unexpected_count = 0 AS success
FROM per_check
), layered AS (
  SELECT r.*, s.layer FROM results r
  JOIN (SELECT DISTINCT suite, layer, expectation_type, column_name FROM expectation_suites) s
    ON s.suite = r.dataset AND s.expectation_type = r."check" AND s.column_name = r.column_name
)
SELECT batch_label, layer, bool_and(success) AS passed,
       coalesce(list_sort(list(dataset || '.' || "check" || '.' || column_name) FILTER (WHERE NOT success)),
                []::VARCHAR[]) AS failed_checks
FROM layered GROUP BY batch_label, layer
