-- Each order's state as of its batch, and as of the last batch.
WITH usable AS (
  SELECT DISTINCT id, datetime_updated, batch_label, state_id FROM customer_feed
  WHERE id IS NOT NULL AND datetime_updated IS NOT NULL
), pairs AS (SELECT DISTINCT batch_label AS b, customer_id FROM order_feed),
known AS (
  SELECT b, id, state_id FROM pairs JOIN usable ON id = customer_id AND batch_label <= b
  QUALIFY row_number() OVER (PARTITION BY b, id ORDER BY datetime_updated DESC, batch_label DESC) = 1
), today AS (
  SELECT id, state_id FROM usable
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, batch_label DESC) = 1
), both_states AS (
  SELECT o.batch_label, CAST(delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date,
         k.state_id AS old_state, t.state_id AS new_state
  FROM order_feed o LEFT JOIN known k ON k.b = o.batch_label AND k.id = o.customer_id
  LEFT JOIN today t ON t.id = o.customer_id
)
SELECT batch_label, deliver_date, state_id, CAST(sum(a) AS BIGINT) AS num_orders, CAST(sum(b) AS BIGINT) AS restated_orders
FROM (SELECT batch_label, deliver_date, old_state AS state_id, 1 AS a, 0 AS b FROM both_states
      UNION ALL SELECT batch_label, deliver_date, new_state, 0, 1 FROM both_states)
GROUP BY 1, 2, 3 HAVING sum(a) <> sum(b)
