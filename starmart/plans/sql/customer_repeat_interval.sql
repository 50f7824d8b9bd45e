-- Days between a customer's consecutive purchase days, per customer country:
-- customers with a repeat purchase, intervals, median and mean interval.
-- Every joined customer row counts, like every interval it carries.
WITH days AS (
  SELECT DISTINCT f.customer_id, d.full_date
  FROM fact_sales f JOIN dim_date d USING (date_id)
  WHERE f.customer_id IS NOT NULL AND d.full_date IS NOT NULL
),
gaps AS (
  SELECT customer_id,
         full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap,
         row_number() OVER (PARTITION BY customer_id ORDER BY full_date) AS rn
  FROM days
)
SELECT c.country, count(*) FILTER (WHERE g.rn = 2) AS repeat_customers, count(*) AS intervals,
       median(g.gap) AS median_days, avg(g.gap) AS mean_days
FROM gaps g JOIN dim_customer c USING (customer_id)
WHERE g.gap IS NOT NULL
GROUP BY c.country
