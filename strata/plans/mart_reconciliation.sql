-- Per scheduled batch: landed order rows against the sales mart's groups and total.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), order_keys AS (
  SELECT DISTINCT customer_id, batch_label FROM order_feed WHERE customer_id IS NOT NULL
), known_time AS (
  SELECT k.customer_id, k.batch_label, max(u.datetime_updated) AS t
  FROM order_keys k JOIN usable u ON u.id = k.customer_id AND u.batch_label <= k.batch_label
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
  FROM order_feed o LEFT JOIN known a ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label
  GROUP BY 1, 2, 3
)
SELECT c.batch_label,
       (SELECT count(*) FROM order_feed o WHERE o.batch_label = c.batch_label) AS order_rows,
       (SELECT count(*) FROM mart m WHERE m.batch_label = c.batch_label) AS mart_rows,
       (SELECT coalesce(sum(num_orders), 0) FROM mart m WHERE m.batch_label = c.batch_label)::BIGINT AS mart_orders,
       (SELECT count(*) FROM order_feed o WHERE o.batch_label = c.batch_label)
         = (SELECT coalesce(sum(num_orders), 0) FROM mart m WHERE m.batch_label = c.batch_label) AS balanced
FROM batch_calendar c
