-- Per batch, all changes the batch implies, tagged by kind and kept with repeats.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), incoming AS (
  SELECT DISTINCT id, first_name, last_name, state_id, datetime_created, datetime_updated, batch_label
  FROM usable
), prior_time AS (
  SELECT i.batch_label, i.id, max(u.datetime_updated) AS prev_t
  FROM (SELECT DISTINCT batch_label, id FROM incoming) i
  JOIN usable u ON u.id = i.id AND u.batch_label < i.batch_label
  GROUP BY i.batch_label, i.id
), prior_ranked AS (
  SELECT p.batch_label, p.id, p.prev_t, u.first_name, u.last_name, u.state_id, u.datetime_created,
         row_number() OVER (PARTITION BY p.batch_label, p.id ORDER BY u.batch_label DESC) AS rn
  FROM prior_time p
  JOIN usable u ON u.id = p.id AND u.datetime_updated = p.prev_t AND u.batch_label < p.batch_label
), prior AS (
  SELECT * FROM prior_ranked WHERE rn = 1
)
SELECT r.batch_label, r.id,
       md5(CAST(r.id AS VARCHAR) || CAST(r.datetime_updated AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       r.first_name, r.last_name, r.state_id, r.datetime_created, r.datetime_updated,
       TRUE AS current, r.datetime_updated AS valid_from, TIMESTAMPTZ '2099-01-01 12:00:00+00' AS valid_to, 'unmatched' AS change
FROM incoming r LEFT JOIN prior p ON p.id = r.id AND p.batch_label = r.batch_label
WHERE p.prev_t IS NULL OR p.prev_t >= r.datetime_updated
UNION ALL
SELECT r.batch_label, r.id,
       md5(CAST(r.id AS VARCHAR) || CAST(r.datetime_updated AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       r.first_name, r.last_name, r.state_id, r.datetime_created, r.datetime_updated,
       TRUE AS current, r.datetime_updated AS valid_from, TIMESTAMPTZ '2099-01-01 12:00:00+00' AS valid_to, 'superseding' AS change
FROM incoming r JOIN prior p ON p.id = r.id AND p.batch_label = r.batch_label
WHERE p.prev_t < r.datetime_updated
UNION ALL
SELECT r.batch_label, p.id,
       md5(CAST(p.id AS VARCHAR) || CAST(p.prev_t AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id,
       p.first_name, p.last_name, p.state_id, p.datetime_created, r.datetime_updated,
       FALSE AS current, p.prev_t AS valid_from, r.datetime_updated AS valid_to, 'expired' AS change
FROM incoming r JOIN prior p ON p.id = r.id AND p.batch_label = r.batch_label
WHERE p.prev_t < r.datetime_updated
