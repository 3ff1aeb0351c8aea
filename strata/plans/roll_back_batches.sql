-- The dimension of the first twelve scheduled batches, without those that failed.
WITH first_batches AS (
  SELECT batch_label FROM batch_calendar ORDER BY batch_label LIMIT 12
), failed AS (
  SELECT batch_label FROM customer_feed WHERE id IS NULL
  UNION
  SELECT batch_label FROM order_feed WHERE order_id IS NOT NULL GROUP BY batch_label, order_id HAVING count(*) > 1
), versions AS (
  SELECT * FROM customer_feed
  WHERE datetime_updated IS NOT NULL AND batch_label IN (FROM first_batches) AND batch_label NOT IN (FROM failed)
  QUALIFY row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) = 1
), chained AS (
  SELECT *, lead(datetime_updated) OVER (PARTITION BY id ORDER BY datetime_updated) AS next FROM versions
)
SELECT id, first_name, last_name, state_id, datetime_created, coalesce(next, datetime_updated) AS datetime_updated,
       next IS NULL AS current, datetime_updated AS valid_from, coalesce(next, TIMESTAMPTZ '2099-01-01 12:00:00+00') AS valid_to
FROM chained
