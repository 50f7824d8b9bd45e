-- Buying customers, orders and revenue per month, split into first-time
-- ('new') and earlier ('returning') buyers.
WITH cm AS (
  SELECT f.customer_id, date_trunc('month', d.full_date) AS month,
         sum(f.total_price) AS rev, count(f.sale_id) AS orders
  FROM fact_sales f JOIN dim_date d USING (date_id)
  WHERE f.customer_id IS NOT NULL AND d.full_date IS NOT NULL
  GROUP BY 1, 2
),
tagged AS (
  SELECT *, CASE WHEN month = min(month) OVER (PARTITION BY customer_id) THEN 'new' ELSE 'returning' END
            AS customer_type
  FROM cm
)
SELECT CAST(month AS DATE) AS month, customer_type, count(*) AS customers,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue
FROM tagged
GROUP BY 1, 2
