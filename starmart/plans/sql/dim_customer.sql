-- Customer dimension: one row per sale_customer_id, attributes of its first record in source order.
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
)
SELECT sale_customer_id AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed
FROM typed WHERE sale_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_customer_id ORDER BY src_mtime, src_file, src_row) = 1
