-- Orders found in more than one batch, their first and last batch, and whether delivery changed.
SELECT order_id, count(DISTINCT batch_label) AS batches, min(batch_label) AS first_batch,
       max(batch_label) AS last_batch,
       count(DISTINCT coalesce(CAST(delivered_on AS VARCHAR), '<null>')) > 1 AS delivery_changed
FROM order_feed
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT batch_label) > 1
