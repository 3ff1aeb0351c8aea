-- Each customer's newest version over all batches, attributes from the newest batch sending it.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), newest AS (
  SELECT id, max(datetime_updated) AS t FROM usable GROUP BY id
), ranked AS (
  SELECT u.*, row_number() OVER (PARTITION BY u.id ORDER BY u.batch_label DESC) AS rn
  FROM usable u JOIN newest n ON n.id = u.id AND n.t = u.datetime_updated
)
SELECT id,
       md5(CAST(id AS VARCHAR) || CAST(datetime_updated AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       first_name, last_name, state_id, datetime_created, datetime_updated AS valid_from
FROM ranked WHERE rn = 1
