-- Load-rule violations of the raw sale records.
SELECT 'missing_sale_id' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'missing_customer_id' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'missing_product_id' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'missing_seller_id' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'bad_sale_date' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'bad_quantity' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'bad_total_price' AS rule, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL) AS BIGINT) AS violations FROM sale_records
UNION ALL
SELECT 'unparsed_value' AS rule, CAST(count(*) FILTER (WHERE (id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) OR (customer_age IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END) IS NULL) OR (product_quantity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(product_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(product_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END) IS NULL) OR (sale_customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) OR (sale_seller_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) OR (sale_product_id IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END) IS NULL) OR (sale_quantity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END) IS NULL) OR (product_reviews IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END) IS NULL) OR (product_price IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL) OR (sale_total_price IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL) OR (product_weight IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_weight, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL) OR (product_rating IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(3,1)) END) IS NULL)) AS BIGINT) AS violations FROM sale_records
