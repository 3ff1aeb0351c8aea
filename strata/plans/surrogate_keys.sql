-- The key of every distinct (id, update time) pair; NULL when either part is NULL.
SELECT DISTINCT id, datetime_updated,
       md5(CAST(id AS VARCHAR) || CAST(datetime_updated AT TIME ZONE 'UTC' AS VARCHAR)) AS customer_surrogate_id
FROM customer_feed
