-- Customer rows without an id or update time, each occurrence kept.
SELECT id, first_name, last_name, state_id, datetime_created, datetime_updated, batch_label, landed_at,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_datetime_updated' END AS reason
FROM customer_feed
WHERE id IS NULL OR datetime_updated IS NULL
