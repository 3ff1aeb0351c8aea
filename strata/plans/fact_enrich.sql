-- Order facts with the state of the version they are keyed to, if it is still current.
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
), final_time AS (
  SELECT id, max(datetime_updated) AS t FROM usable GROUP BY id
), final_ranked AS (
  SELECT f.id, f.t, u.state_id, row_number() OVER (PARTITION BY f.id ORDER BY u.batch_label DESC) AS rn
  FROM final_time f JOIN usable u ON u.id = f.id AND u.datetime_updated = f.t
)
SELECT o.batch_label, o.order_id, a.customer_surrogate_id,
       CAST(o.delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date,
       CASE WHEN a.t = f.t THEN f.state_id END AS state_id
FROM order_feed o
LEFT JOIN known a ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label
LEFT JOIN final_ranked f ON f.id = o.customer_id AND f.rn = 1
