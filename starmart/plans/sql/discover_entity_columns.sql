-- How consistently each column follows each entity's key.
WITH flat AS MATERIALIZED (SELECT * EXCLUDE (src_file, src_mtime, src_row) FROM {flat_sales}),
texts AS (SELECT row_number() OVER () AS r, CAST(COLUMNS(*) AS VARCHAR) FROM flat),
long AS MATERIALIZED (UNPIVOT texts ON COLUMNS(* EXCLUDE r) INTO NAME column_name VALUE value),
keys AS (SELECT r, column_name AS key_column, value AS key FROM long WHERE column_name IN ('sale_customer_id', 'sale_product_id', 'sale_seller_id', 'store_name', 'supplier_name')),
judged AS (
  SELECT key_column, column_name, key, count(*) AS n, count(DISTINCT value) AS d
  FROM keys JOIN long USING (r) GROUP BY ALL
), summed AS (
  SELECT key_column, column_name, count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (n > 1 AND d > 1) AS conflicting_keys FROM judged GROUP BY ALL
), pairs AS (
  SELECT k.key_column, c.column_name
  FROM (SELECT unnest(['sale_customer_id', 'sale_product_id', 'sale_seller_id', 'store_name', 'supplier_name']) AS key_column) k,
       (SELECT column_name FROM (DESCRIBE sale_records) WHERE column_name NOT LIKE 'src_%') c
  WHERE k.key_column <> c.column_name
)
SELECT key_column, column_name, coalesce(repeated_keys, 0) AS repeated_keys, coalesce(conflicting_keys, 0) AS conflicting_keys,
       1 - conflicting_keys / nullif(repeated_keys, 0) AS consistency
FROM pairs LEFT JOIN summed USING (key_column, column_name)
