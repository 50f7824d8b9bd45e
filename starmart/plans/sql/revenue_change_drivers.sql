-- Revenue change of each category from year to year, by cause.
WITH yearly AS (
  SELECT p.product_id, p.category, d.year, sum(f.quantity) AS units, sum(f.total_price) AS revenue
  FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_date d USING (date_id)
  WHERE d.year IS NOT NULL AND f.quantity IS NOT NULL AND f.total_price IS NOT NULL
  GROUP BY ALL HAVING sum(f.quantity) > 0
), years AS (
  SELECT DISTINCT year FROM yearly WHERE year - 1 IN (SELECT year FROM yearly)
), sides AS (
  SELECT product_id, category, y.year, max(revenue) FILTER (a.year = y.year) AS r1, max(revenue) FILTER (a.year < y.year) AS r0,
         max(units) FILTER (a.year = y.year) AS u1, max(units) FILTER (a.year < y.year) AS u0
  FROM years y JOIN yearly a ON a.year IN (y.year, y.year - 1) GROUP BY ALL
), priced AS (
  SELECT *, sign(r0) * ((2 * abs(CAST(r0 * 100 AS HUGEINT)) * u1 + u0) // (2 * u0)) * 0.01 AS expected FROM sides
)
SELECT category AS product_category, CAST(year AS INTEGER) AS year, CAST(sum(coalesce(r1, 0) - coalesce(r0, 0)) AS DECIMAL(18,2)) AS revenue_change,
       CAST(coalesce(sum(r1 - expected), 0) AS DECIMAL(18,2)) AS price_effect, CAST(coalesce(sum(expected - r0) FILTER (r1 IS NOT NULL), 0) AS DECIMAL(18,2)) AS volume_effect,
       CAST(coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS DECIMAL(18,2)) AS new_products, CAST(coalesce(-sum(r0) FILTER (r1 IS NULL), 0) AS DECIMAL(18,2)) AS dropped_products
FROM priced GROUP BY category, year
