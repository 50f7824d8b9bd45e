-- Store revenue per city, per country and overall.
WITH store_totals AS (
  SELECT t.store_id, s.name AS store_name, s.city, s.country, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, t.n AS total_orders,
         CASE WHEN t.n > 0 THEN (sign(round(t.rev, 2)) * ((2 * abs(CAST(round(t.rev, 2) * 100 AS HUGEINT)) + t.n) // (2 * t.n))) * 0.01 END AS avg_check
  FROM (SELECT store_id, sum(total_price) AS rev, count(sale_id) AS n
        FROM fact_sales WHERE store_id IS NOT NULL GROUP BY store_id) t
  JOIN dim_store s USING (store_id)
)
SELECT 'city' AS level, country, city, CAST(round(sum(revenue_exact), 2) AS DOUBLE) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders, count(*) AS stores
FROM store_totals GROUP BY country, city
UNION ALL
SELECT 'country', country, NULL, CAST(round(sum(revenue_exact), 2) AS DOUBLE), CAST(sum(total_orders) AS BIGINT), count(*)
FROM store_totals GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(round(sum(revenue_exact), 2) AS DOUBLE), CAST(sum(total_orders) AS BIGINT), count(*)
FROM store_totals
