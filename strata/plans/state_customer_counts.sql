-- Current customers per verbatim state code.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), newest AS (
  SELECT id, max(datetime_updated) AS t FROM usable GROUP BY id
), ranked AS (
  SELECT u.id, u.state_id, row_number() OVER (PARTITION BY u.id ORDER BY u.batch_label DESC) AS rn
  FROM usable u JOIN newest n ON n.id = u.id AND n.t = u.datetime_updated
)
SELECT state_id, count(*) AS customers FROM ranked WHERE rn = 1 GROUP BY state_id
