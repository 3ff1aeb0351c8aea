-- Invariant counts of the dimension built over all batches.
WITH usable AS (
  SELECT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), versions AS (
  SELECT DISTINCT id, datetime_updated AS t FROM usable
), dim AS (
  SELECT id, md5(CAST(id AS VARCHAR) || CAST(t AT TIME ZONE 'UTC' AS VARCHAR)) AS k,
         lead(t) OVER (PARTITION BY id ORDER BY t) IS NULL AS current, t AS valid_from,
         coalesce(lead(t) OVER (PARTITION BY id ORDER BY t), TIMESTAMPTZ '2099-01-01 12:00:00+00') AS valid_to
  FROM versions
), nxt AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS next_from FROM dim
)
SELECT (SELECT count(*) FROM dim) AS versions,
       (SELECT count(DISTINCT id) FROM dim) AS ids,
       (SELECT count(*) FROM (SELECT id FROM dim GROUP BY id HAVING sum(CASE WHEN current THEN 1 ELSE 0 END) <> 1)) AS bad_current,
       (SELECT count(*) FROM nxt WHERE NOT current AND valid_to IS DISTINCT FROM next_from) AS gaps,
       (SELECT count(*) FROM (SELECT k FROM dim GROUP BY k HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM (SELECT id FROM dim GROUP BY id HAVING sum(CASE WHEN current THEN 1 ELSE 0 END) <> 1)) = 0
       AND (SELECT count(*) FROM nxt WHERE NOT current AND valid_to IS DISTINCT FROM next_from) = 0
       AND (SELECT count(*) FROM (SELECT k FROM dim GROUP BY k HAVING count(*) > 1)) = 0 AS passed
