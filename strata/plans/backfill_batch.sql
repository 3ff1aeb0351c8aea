-- The sales mart after a replay and a rerun of the newest batch equals the replay's.
WITH bronze_pass AS (
  SELECT c.batch_label
  FROM batch_calendar c
  WHERE NOT EXISTS (SELECT 1 FROM customer_feed f WHERE f.batch_label = c.batch_label AND f.id IS NULL)
    AND NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.batch_label = c.batch_label AND o.order_id IS NOT NULL
                    GROUP BY o.order_id HAVING count(*) > 1)
), cust AS (
  SELECT f.* FROM customer_feed f JOIN bronze_pass p ON p.batch_label = f.batch_label
), ord AS (
  SELECT o.* FROM order_feed o JOIN bronze_pass p ON p.batch_label = o.batch_label
), usable AS (
  SELECT * FROM cust WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), known_time AS (
  SELECT k.customer_id, k.batch_label, max(u.datetime_updated) AS t
  FROM (SELECT DISTINCT customer_id, batch_label FROM ord WHERE customer_id IS NOT NULL) k
  JOIN usable u ON u.id = k.customer_id AND u.batch_label <= k.batch_label
  GROUP BY k.customer_id, k.batch_label
), known_ranked AS (
  SELECT a.customer_id, a.batch_label, a.t, u.state_id,
         row_number() OVER (PARTITION BY a.customer_id, a.batch_label ORDER BY u.batch_label DESC) AS rn
  FROM known_time a
  JOIN usable u ON u.id = a.customer_id AND u.datetime_updated = a.t AND u.batch_label <= a.batch_label
), known AS (
  SELECT customer_id, batch_label, t, state_id,
         md5(CAST(customer_id AS VARCHAR) || CAST(t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id
  FROM known_ranked WHERE rn = 1
), mart AS (
  SELECT o.batch_label, CAST(o.delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date, a.state_id,
         count(*) AS num_orders
  FROM ord o LEFT JOIN known a ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label
  GROUP BY 1, 2, 3
), gold_pass AS (
  SELECT DISTINCT batch_label FROM mart
  WHERE batch_label NOT IN (SELECT batch_label FROM mart WHERE state_id IS NULL)
)
SELECT deliver_date, state_id, num_orders, batch_label AS partition
FROM mart WHERE batch_label IN (SELECT batch_label FROM gold_pass)
