-- Five stores with the highest revenue, ties kept.
WITH store_totals AS (
  SELECT t.store_id, s.name AS store_name, s.city, s.country, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, t.n AS total_orders,
         CASE WHEN t.n > 0 THEN (sign(round(t.rev, 2)) * ((2 * abs(CAST(round(t.rev, 2) * 100 AS HUGEINT)) + t.n) // (2 * t.n))) * 0.01 END AS avg_check
  FROM (SELECT store_id, sum(total_price) AS rev, count(sale_id) AS n
        FROM fact_sales WHERE store_id IS NOT NULL GROUP BY store_id) t
  JOIN dim_store s USING (store_id)
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS sales_rank FROM store_totals)
SELECT store_id, store_name, city, country, CAST(total_revenue AS DOUBLE) AS total_revenue, sales_rank
FROM r WHERE sales_rank <= 5 AND total_revenue IS NOT NULL
