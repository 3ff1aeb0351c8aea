-- Rows and distinct ids landed per scheduled batch in each feed.
SELECT c.batch_label, c.cutoff_at,
       (SELECT count(*) FROM customer_feed f WHERE f.batch_label = c.batch_label) AS customer_rows,
       (SELECT count(*) FROM order_feed f WHERE f.batch_label = c.batch_label) AS order_rows,
       (SELECT count(DISTINCT id) FROM customer_feed f WHERE f.batch_label = c.batch_label) AS customer_ids,
       (SELECT count(DISTINCT order_id) FROM order_feed f WHERE f.batch_label = c.batch_label) AS order_ids
FROM batch_calendar c
