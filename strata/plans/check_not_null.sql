-- Per scheduled batch: landed customer rows and those without an id.
SELECT c.batch_label,
       count(f.batch_label) AS row_count,
       count(f.batch_label) FILTER (WHERE f.id IS NULL) AS unexpected_count,
       count(f.batch_label) FILTER (WHERE f.id IS NULL) = 0 AS success
FROM batch_calendar c LEFT JOIN customer_feed f ON f.batch_label = c.batch_label
GROUP BY c.batch_label
