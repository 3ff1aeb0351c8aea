-- The customer dimension over all batches: one row per distinct (id, update time),
-- attributes from the newest batch that sent the version, chained in time order.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) AS rn
  FROM usable
), versions AS (
  SELECT id, datetime_updated AS t, first_name, last_name, state_id, datetime_created
  FROM ranked WHERE rn = 1
), chained AS (
  SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS next_t FROM versions
)
SELECT id,
       md5(CAST(id AS VARCHAR) || CAST(t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       first_name, last_name, state_id, datetime_created,
       coalesce(next_t, t) AS datetime_updated,
       next_t IS NULL AS current,
       t AS valid_from,
       coalesce(next_t, TIMESTAMPTZ '2099-01-01 12:00:00+00') AS valid_to
FROM chained
