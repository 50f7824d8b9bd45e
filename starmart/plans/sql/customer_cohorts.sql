-- Monthly retention of customer cohorts.
WITH a AS (
  SELECT DISTINCT f.customer_id, date_trunc('month', d.full_date) AS month
  FROM fact_sales f JOIN dim_date d USING (date_id) WHERE f.customer_id IS NOT NULL AND d.full_date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort)
GROUP BY 1, 2
