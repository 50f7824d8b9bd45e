-- Spellings of store and supplier names, each with the commonest one of its name.
WITH spellings AS (
  SELECT 'store' AS entity, store_name AS name FROM sale_records UNION ALL SELECT 'supplier', supplier_name FROM sale_records
), counted AS (
  SELECT entity, name, count(*) AS records, lower(regexp_replace(trim(name, E' \t\r\n'), '[ \t\r\n]+', ' ', 'g')) AS plain
  FROM spellings WHERE name IS NOT NULL GROUP BY entity, name
)
SELECT entity, name, first_value(name) OVER (PARTITION BY entity, plain ORDER BY records DESC, name) AS merged_name, records FROM counted
