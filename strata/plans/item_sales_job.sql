-- Orders per item for every batch that passed: no order id twice within the batch.
WITH failed AS (
  SELECT DISTINCT batch_label FROM order_feed WHERE order_id IS NOT NULL GROUP BY batch_label, order_id HAVING count(*) > 1
), passed AS (
  SELECT * FROM order_feed WHERE batch_label NOT IN (SELECT batch_label FROM failed)
    AND batch_label IN (SELECT batch_label FROM batch_calendar)
), first AS (
  SELECT item_id, min(batch_label) AS first_batch FROM passed GROUP BY item_id
)
SELECT item_id, count(*) AS num_orders, count(delivered_on) AS delivered_orders, first_batch, batch_label AS "partition"
FROM passed JOIN first USING (item_id) GROUP BY item_id, first_batch, batch_label
