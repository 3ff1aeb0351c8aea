-- Orders placed before their batch's window, with the days and batches that they belong to.
WITH windows AS (
  SELECT batch_label, cutoff_at, (SELECT max(c.cutoff_at) FROM batch_calendar c WHERE c.cutoff_at < b.cutoff_at) AS start
  FROM batch_calendar b
), early AS (
  SELECT o.*, h.batch_label AS home FROM order_feed o JOIN windows w USING (batch_label)
  JOIN windows h ON o.datetime_order_placed < h.cutoff_at AND (h.start IS NULL OR o.datetime_order_placed >= h.start)
  WHERE o.datetime_order_placed < w.start
), found AS (
  SELECT batch_label, coalesce(list_sort(list(DISTINCT CAST(delivered_on AT TIME ZONE 'UTC' AS DATE))
           FILTER (delivered_on IS NOT NULL)), []) AS mart_days, list_sort(list(DISTINCT home)) AS home_batches
  FROM early GROUP BY batch_label
), counts AS (
  SELECT w.batch_label, count(o.batch_label) AS orders,
         count(*) FILTER (o.datetime_order_placed < w.start) AS early_orders
  FROM windows w LEFT JOIN order_feed o USING (batch_label) GROUP BY w.batch_label
)
SELECT batch_label, orders, early_orders, early_orders / nullif(orders, 0) AS early_share,
       coalesce(mart_days, []) AS mart_days, coalesce(home_batches, []) AS home_batches
FROM counts LEFT JOIN found USING (batch_label)
