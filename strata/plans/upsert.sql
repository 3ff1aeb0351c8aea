-- A table keyed by (id, update time) after merging every batch in label order: the newest
-- batch's row per non-NULL key, plus every batch's distinct rows with a NULL key part.
WITH rows AS (
  SELECT DISTINCT id, first_name, last_name, state_id, datetime_created, datetime_updated, batch_label
  FROM customer_feed
), keyed AS (
  SELECT *, row_number() OVER (PARTITION BY id, datetime_updated ORDER BY batch_label DESC) AS rn
  FROM rows WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
)
SELECT id, first_name, last_name, state_id, datetime_created, datetime_updated, batch_label
FROM keyed WHERE rn = 1
UNION ALL
SELECT * FROM rows WHERE id IS NULL OR datetime_updated IS NULL
