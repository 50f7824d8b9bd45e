-- Sales fact: every record with date, store and supplier ids looked up.
WITH typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(customer_age, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END AS customer_age,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(product_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(product_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END AS product_quantity,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_customer_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END AS sale_customer_id,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_seller_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END AS sale_seller_id,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_product_id, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END AS sale_product_id,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_quantity, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END AS sale_quantity,
    CASE WHEN regexp_full_match(regexp_replace(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(product_reviews, '^\s+|\s+$', '', 'g'), '[.][0-9]*$', '') AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS product_price,
    CASE WHEN regexp_full_match(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(sale_total_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sale_total_price,
    CASE WHEN regexp_full_match(regexp_replace(product_weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_weight, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS product_weight,
    CASE WHEN regexp_full_match(regexp_replace(product_rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(product_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(3,1)) END AS product_rating
  )
  FROM sale_records
),
dates AS (
  SELECT full_date, CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id
  FROM (SELECT DISTINCT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS full_date FROM typed) WHERE full_date IS NOT NULL
),
stores AS (
  SELECT name, CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST) AS BIGINT) AS store_id
  FROM (SELECT DISTINCT store_name AS name FROM typed)
),
suppliers AS (
  SELECT name, CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST) AS BIGINT) AS supplier_id
  FROM (SELECT DISTINCT supplier_name AS name FROM typed)
)
SELECT t.id AS sale_id, d.date_id, t.sale_customer_id AS customer_id, t.sale_product_id AS product_id,
       s.store_id, p.supplier_id, t.sale_seller_id AS seller_id, t.sale_quantity AS quantity,
       t.product_price AS unit_price, t.sale_total_price AS total_price
FROM typed t
LEFT JOIN dates d ON d.full_date = CASE WHEN regexp_full_match(t.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(t.sale_date, '%m/%d/%Y') AS DATE) END
LEFT JOIN stores s ON s.name = t.store_name
LEFT JOIN suppliers p ON p.name = t.supplier_name
