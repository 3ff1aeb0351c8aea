-- Customers by month of first order, and how many of them order in each month.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', datetime_order_placed AT TIME ZONE 'UTC') AS DATE) AS order_month
  FROM order_feed WHERE customer_id IS NOT NULL
), cohorts AS (
  SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM active
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, order_month, count(*) AS customers, cohort_size, count(*) / cohort_size AS retained
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, order_month, cohort_size
