-- The dimension after a gated replay: versions of bronze-passing batches only.
WITH bronze_pass AS (
  SELECT c.batch_label
  FROM batch_calendar c
  WHERE NOT EXISTS (SELECT 1 FROM customer_feed f WHERE f.batch_label = c.batch_label AND f.id IS NULL)
    AND NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.batch_label = c.batch_label AND o.order_id IS NOT NULL
                    GROUP BY o.order_id HAVING count(*) > 1)
), cust AS (
  SELECT f.* FROM customer_feed f JOIN bronze_pass p ON p.batch_label = f.batch_label
), ord AS (
  SELECT o.* FROM order_feed o JOIN bronze_pass p ON p.batch_label = o.batch_label
), usable AS (
  SELECT * FROM cust WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) AS rn
  FROM usable
), chained AS (
  SELECT id, datetime_updated AS t, first_name, last_name, state_id, datetime_created,
         lead(datetime_updated) OVER (PARTITION BY id ORDER BY datetime_updated) AS next_t
  FROM ranked WHERE rn = 1
)
SELECT id,
       md5(CAST(id AS VARCHAR) || CAST(t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       first_name, last_name, state_id, datetime_created,
       coalesce(next_t, t) AS datetime_updated, next_t IS NULL AS current, t AS valid_from,
       coalesce(next_t, TIMESTAMPTZ '2099-01-01 12:00:00+00') AS valid_to
FROM chained
