-- A version sent again with other attributes than the last batch that sent it.
WITH sent AS (
  SELECT DISTINCT id, datetime_updated, batch_label, first_name, last_name, state_id, datetime_created
  FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), pairs AS (
  SELECT *, lag(batch_label) OVER w AS previous_batch, lag(first_name) OVER w AS old_first_name,
         lag(last_name) OVER w AS old_last_name, lag(state_id) OVER w AS old_state_id,
         lag(datetime_created) OVER w AS old_datetime_created
  FROM sent WINDOW w AS (PARTITION BY id, datetime_updated ORDER BY batch_label)
)
SELECT batch_label, id, datetime_updated AS valid_from, previous_batch, old_first_name, first_name AS new_first_name,
       old_last_name, last_name AS new_last_name, old_state_id, state_id AS new_state_id, old_datetime_created,
       datetime_created AS new_datetime_created
FROM pairs WHERE previous_batch IS NOT NULL AND (first_name IS DISTINCT FROM old_first_name
  OR last_name IS DISTINCT FROM old_last_name OR state_id IS DISTINCT FROM old_state_id
  OR datetime_created IS DISTINCT FROM old_datetime_created)
