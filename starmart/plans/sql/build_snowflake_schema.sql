-- Lookup tables of countries, cities, categories and brands.
WITH country AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT country AS name FROM dim_customer UNION SELECT country FROM dim_seller UNION SELECT country FROM dim_store UNION SELECT country FROM dim_supplier)
  WHERE name IS NOT NULL
), place AS (
  SELECT country, city FROM dim_store UNION SELECT country, city FROM dim_supplier
), city AS (
  SELECT p.city AS name, c.id AS parent_id FROM place p LEFT JOIN country c ON c.name = p.country WHERE p.city IS NOT NULL OR p.country IS NOT NULL
)
SELECT 'country' AS table_name, id, name, CAST(NULL AS BIGINT) AS parent_id FROM country
UNION ALL SELECT 'city', row_number() OVER (ORDER BY parent_id NULLS FIRST, name NULLS FIRST), name, parent_id FROM city
UNION ALL SELECT 'category', row_number() OVER (ORDER BY category), category, NULL FROM (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL)
UNION ALL SELECT 'brand', row_number() OVER (ORDER BY brand), brand, NULL FROM (SELECT DISTINCT brand FROM dim_product WHERE brand IS NOT NULL)
