-- What each raw text column holds.
WITH long AS (
  UNPIVOT (SELECT * EXCLUDE (src_file, src_mtime, src_row) FROM sale_records) ON COLUMNS(*) INTO NAME column_name VALUE value
), counted AS (
  SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL
), names AS (
  SELECT column_name FROM (DESCRIBE sale_records) WHERE column_name NOT LIKE 'src_%'
), found AS (
  SELECT column_name, CAST(sum(n) AS BIGINT) AS filled, count(*) AS distinct_values, CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
         CAST(coalesce(sum(n) FILTER (regexp_full_match(trim(value, ' '), '[+-]?[0-9]+([.][0-9]+)?')), 0) AS BIGINT) AS number_values,
         CAST(coalesce(sum(n) FILTER (regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND TRY_STRPTIME(value, '%m/%d/%Y') IS NOT NULL), 0) AS BIGINT) AS date_values,
         first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
  FROM counted GROUP BY column_name
)
SELECT column_name, (SELECT count(*) FROM sale_records) - coalesce(filled, 0) AS nulls, coalesce(distinct_values, 0) AS distinct_values, min_length, max_length,
       coalesce(number_values, 0) AS number_values, coalesce(date_values, 0) AS date_values, top_value, coalesce(top_count, 0) AS top_count
FROM names LEFT JOIN found USING (column_name)
