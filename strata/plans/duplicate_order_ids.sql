-- Order ids landing more than once in one batch, and whether all copies are identical
-- (rows compared whole, NULL fields equal).
SELECT batch_label, order_id, count(*) AS copies,
       count(DISTINCT (customer_id, item_id, item_name, delivered_on, datetime_order_placed, landed_at)) = 1
         AS identical
FROM order_feed
WHERE order_id IS NOT NULL
GROUP BY batch_label, order_id
HAVING count(*) > 1
