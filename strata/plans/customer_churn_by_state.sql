-- For every batch, each customer's current version up to it and before it.
WITH usable AS (
  SELECT DISTINCT * FROM customer_feed WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), labels AS (SELECT DISTINCT batch_label AS b FROM usable),
now_state AS (
  SELECT b, id, state_id FROM labels JOIN usable ON batch_label <= b
  QUALIFY row_number() OVER (PARTITION BY b, id ORDER BY datetime_updated DESC, batch_label DESC) = 1
), old_state AS (
  SELECT b, id, state_id FROM labels JOIN usable ON batch_label < b
  QUALIFY row_number() OVER (PARTITION BY b, id ORDER BY datetime_updated DESC, batch_label DESC) = 1
)
SELECT n.b AS batch_label, o.state_id AS old_state_id, n.state_id AS new_state_id, count(*) AS customers
FROM now_state n JOIN old_state o ON o.b = n.b AND o.id = n.id
WHERE n.state_id IS DISTINCT FROM o.state_id GROUP BY 1, 2, 3
