-- Calendar-month revenue against the average month.
WITH m AS (
  SELECT d.year, d.month, sum(f.total_price) AS rev FROM fact_sales f JOIN dim_date d USING (date_id)
  WHERE d.year IS NOT NULL AND d.month IS NOT NULL GROUP BY ALL
)
SELECT CAST(month AS INTEGER) AS month, count(*) AS years, avg(CAST(rev AS DOUBLE)) AS avg_monthly_revenue,
       avg(CAST(rev AS DOUBLE)) / (SELECT avg(CAST(rev AS DOUBLE)) FROM m) AS seasonality_index
FROM m GROUP BY month
