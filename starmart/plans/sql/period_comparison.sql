-- Month against the previous calendar month and the same month a year before.
WITH months AS (
  SELECT d.year, d.month, sum(f.total_price) AS rev, count(f.sale_id) AS n, count(f.total_price) AS priced
  FROM fact_sales f JOIN dim_date d USING (date_id)
  GROUP BY d.year, d.month
), time_sales AS (
  SELECT year, month, round(rev, 2) AS monthly_revenue, n AS monthly_orders,
         CASE WHEN priced > 0 THEN (sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + priced) // (2 * priced))) * 0.01 END AS avg_order_size,
         round(sum(rev) OVER (PARTITION BY year), 2) AS yearly_revenue
  FROM months
),
k AS (SELECT year, month, monthly_revenue, year * 12 + month - 1 AS m FROM time_sales)
SELECT CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month,
       CAST(a.monthly_revenue AS DOUBLE) AS monthly_revenue,
       CAST(p.monthly_revenue AS DOUBLE) AS prev_month_revenue,
       CAST(a.monthly_revenue - p.monthly_revenue AS DOUBLE) AS mom_change,
       CAST(y.monthly_revenue AS DOUBLE) AS prev_year_revenue,
       CAST(a.monthly_revenue - y.monthly_revenue AS DOUBLE) AS yoy_change
FROM k a LEFT JOIN k p ON p.m = a.m - 1 LEFT JOIN k y ON y.m = a.m - 12
ORDER BY a.year, a.month
