-- Supplier revenue and its share per supplier country.
WITH supplier_totals AS (
  SELECT t.supplier_id, s.name AS supplier_name, s.country AS supplier_country, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, CASE WHEN t.priced > 0 THEN (sign(t.price_sum) * ((2 * abs(CAST(t.price_sum * 100 AS HUGEINT)) + t.priced) // (2 * t.priced))) * 0.01 END AS avg_product_price,
         t.n AS orders_count
  FROM (SELECT supplier_id, sum(total_price) AS rev, sum(unit_price) AS price_sum, count(unit_price) AS priced,
               count(sale_id) AS n
        FROM fact_sales f
        WHERE supplier_id IS NOT NULL AND EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
        GROUP BY supplier_id) t
  JOIN dim_supplier s USING (supplier_id)
),
c AS (SELECT supplier_country, sum(revenue_exact) AS rev, count(*) AS suppliers FROM supplier_totals GROUP BY supplier_country)
SELECT supplier_country, CAST(round(rev, 2) AS DOUBLE) AS total_revenue, suppliers,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share
FROM c
