-- A batch-partitioned order table after publishing every batch, republishing each with its
-- distinct rows and republishing the newest label empty.
SELECT DISTINCT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed,
       batch_label AS partition
FROM order_feed
WHERE batch_label < (SELECT max(batch_label) FROM order_feed)
