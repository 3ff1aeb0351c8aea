-- Orders whose customer is NULL or has no usable customer row up to the order's batch.
SELECT o.order_id, o.customer_id, o.item_id, o.item_name, o.delivered_on, o.datetime_order_placed,
       o.batch_label, o.landed_at,
       CASE WHEN o.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM order_feed o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_feed c
                  WHERE c.id = o.customer_id AND c.datetime_updated IS NOT NULL
                    AND c.batch_label <= o.batch_label)
