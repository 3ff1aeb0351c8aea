-- Customer versions, each ended by the next version or removal notice of its customer.
WITH versions AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) = 1
), ended AS (
  SELECT v.id, v.datetime_updated AS t,
         least((SELECT min(w.datetime_updated) FROM versions w WHERE w.id = v.id AND w.datetime_updated > v.datetime_updated),
               (SELECT min(r.removed_at) FROM customer_removals r WHERE r.id = v.id AND r.removed_at > v.datetime_updated)) AS ended_at
  FROM versions v
)
SELECT v.id, md5(CAST(v.id AS VARCHAR) || CAST(t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       first_name, last_name, state_id, datetime_created, coalesce(ended_at, t) AS datetime_updated,
       ended_at IS NULL AS current, t AS valid_from, coalesce(ended_at, TIMESTAMPTZ '2099-01-01 12:00:00+00') AS valid_to
FROM versions v JOIN ended e ON e.id = v.id AND e.t = v.datetime_updated
