-- Sold unit prices against the catalogue price.
WITH t AS (
  SELECT f.product_id, CAST(p.price AS DECIMAL(18,2)) AS catalog_price, f.unit_price
  FROM fact_sales f JOIN dim_product p USING (product_id) WHERE f.unit_price IS NOT NULL
), g AS (
  SELECT product_id, catalog_price, min(unit_price) AS mn, max(unit_price) AS mx, sum(unit_price) AS s, count(*) AS n,
         count(*) FILTER (WHERE catalog_price IS NOT NULL AND unit_price <> catalog_price) AS off
  FROM t GROUP BY ALL
)
SELECT product_id, catalog_price, CAST(mn AS DECIMAL(18,2)) AS min_unit_price, CAST(mx AS DECIMAL(18,2)) AS max_unit_price,
       CAST((sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n))) * 0.01 AS DECIMAL(18,2)) AS avg_unit_price, off AS off_price_sales
FROM g
