-- Per scheduled batch: landed order rows and those whose non-NULL order id repeats in the batch.
WITH counted AS (
  SELECT batch_label, order_id, count(*) OVER (PARTITION BY batch_label, order_id) AS n FROM order_feed
)
SELECT c.batch_label,
       count(f.batch_label) AS row_count,
       count(f.batch_label) FILTER (WHERE f.order_id IS NOT NULL AND f.n > 1) AS unexpected_count,
       count(f.batch_label) FILTER (WHERE f.order_id IS NOT NULL AND f.n > 1) = 0 AS success
FROM batch_calendar c LEFT JOIN counted f ON f.batch_label = c.batch_label
GROUP BY c.batch_label
