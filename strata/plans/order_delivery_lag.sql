-- Seconds from placement to delivery; quantiles are the smallest lags that cover the share.
WITH lags AS (
  SELECT batch_label, CAST(delivered_on AT TIME ZONE 'UTC' AS DATE) AS deliver_date,
         epoch_us(delivered_on) - epoch_us(datetime_order_placed) AS lag
  FROM order_feed WHERE delivered_on IS NOT NULL
)
SELECT batch_label, deliver_date, count(*) FILTER (lag >= 0) AS orders, count(*) FILTER (lag < 0) AS early_orders,
       min(lag) FILTER (lag >= 0) / 1e6 AS min_lag,
       CAST(sum(lag) FILTER (lag >= 0) AS DOUBLE) / nullif(count(*) FILTER (lag >= 0), 0) / 1e6 AS mean_lag,
       quantile_disc(lag, 0.5) FILTER (lag >= 0) / 1e6 AS median_lag,
       quantile_disc(lag, 0.9) FILTER (lag >= 0) / 1e6 AS p90_lag, max(lag) FILTER (lag >= 0) / 1e6 AS max_lag
FROM lags GROUP BY 1, 2
