-- Mean order value per month.
WITH months AS (
  SELECT d.year, d.month, sum(f.total_price) AS rev, count(f.sale_id) AS n, count(f.total_price) AS priced
  FROM fact_sales f JOIN dim_date d USING (date_id)
  GROUP BY d.year, d.month
), time_sales AS (
  SELECT year, month, round(rev, 2) AS monthly_revenue, n AS monthly_orders,
         CASE WHEN priced > 0 THEN (sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + priced) // (2 * priced))) * 0.01 END AS avg_order_size,
         round(sum(rev) OVER (PARTITION BY year), 2) AS yearly_revenue
  FROM months
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(avg_order_size AS DOUBLE) AS avg_order_size
FROM time_sales ORDER BY year, month
