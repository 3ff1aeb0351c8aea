-- Bronze orders after a gated landing of every scheduled batch: rows of batches whose
-- customer ids are all present and whose order ids do not repeat.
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
)
SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed, batch_label AS partition
FROM ord
