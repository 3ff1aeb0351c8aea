-- The dimension version of each customer valid at each scheduled cutoff.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) AS rn
  FROM usable
), chained AS (
  SELECT id, datetime_updated AS t, state_id,
         lead(datetime_updated) OVER (PARTITION BY id ORDER BY datetime_updated) AS next_t
  FROM ranked WHERE rn = 1
)
SELECT c.batch_label, d.id,
       md5(CAST(d.id AS VARCHAR) || CAST(d.t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       d.state_id, d.t AS valid_from
FROM chained d JOIN batch_calendar c
  ON d.t <= c.cutoff_at AND c.cutoff_at < coalesce(d.next_t, TIMESTAMPTZ '2099-01-01 12:00:00+00')
