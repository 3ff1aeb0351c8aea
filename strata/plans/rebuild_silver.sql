-- Facts rebuilt from every stored bronze batch (no gates): each order keyed as of its batch.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), known_time AS (
  SELECT k.customer_id, k.batch_label, max(u.datetime_updated) AS t
  FROM (SELECT DISTINCT customer_id, batch_label FROM order_feed WHERE customer_id IS NOT NULL) k
  JOIN usable u ON u.id = k.customer_id AND u.batch_label <= k.batch_label
  GROUP BY k.customer_id, k.batch_label
)
SELECT o.order_id, o.customer_id, o.item_id, o.item_name, o.delivered_on, o.datetime_order_placed,
       md5(CAST(a.customer_id AS VARCHAR) || CAST(a.t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       o.batch_label AS partition
FROM order_feed o LEFT JOIN known_time a ON a.customer_id = o.customer_id AND a.batch_label = o.batch_label
