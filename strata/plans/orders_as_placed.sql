-- One row for each order, joined to the newest version not after its placement.
WITH once AS (
  SELECT order_id, customer_id, item_id, datetime_order_placed,
         max({'b': batch_label, 'd': delivered_on}) FILTER (delivered_on IS NOT NULL).d AS delivered_on,
         min(batch_label) AS first_batch, max(batch_label) AS last_batch
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL
), known AS (
  SELECT id, datetime_updated, arg_max({'s': state_id}, batch_label).s AS state_id FROM customer_feed
  WHERE id IS NOT NULL AND datetime_updated IS NOT NULL GROUP BY 1, 2
)
SELECT once.*, datetime_updated AS version_from, state_id
FROM once ASOF LEFT JOIN known ON id = customer_id AND datetime_updated <= datetime_order_placed
