-- Per batch, incoming rows older than the customer's current version before the batch.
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
SELECT r.batch_label, r.id, r.datetime_updated, r.state_id, p.prev_t AS current_before
FROM incoming r JOIN prior p ON p.id = r.id AND p.batch_label = r.batch_label
WHERE r.datetime_updated < p.prev_t
