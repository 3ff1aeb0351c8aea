-- The landed orders of the newest batch.
SELECT * FROM order_feed WHERE batch_label = (SELECT max(batch_label) FROM order_feed)
