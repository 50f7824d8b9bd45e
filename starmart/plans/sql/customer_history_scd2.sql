-- Customer attribute versions in source order (type 2 history).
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
r AS (
  SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed, src_mtime, src_file, src_row
  FROM typed WHERE sale_customer_id IS NOT NULL
), m AS (
  SELECT *, (row_number() OVER w = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR age IS DISTINCT FROM lag(age) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR postal_code IS DISTINCT FROM lag(postal_code) OVER w OR pet_type IS DISTINCT FROM lag(pet_type) OVER w OR pet_name IS DISTINCT FROM lag(pet_name) OVER w OR pet_breed IS DISTINCT FROM lag(pet_breed) OVER w) AS starts
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY src_mtime, src_file, src_row)
), v AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY src_mtime, src_file, src_row
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM m
)
SELECT customer_id, CAST(version AS INTEGER) AS version, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed,
       src_mtime AS valid_from, lead(src_mtime) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM v WHERE starts
