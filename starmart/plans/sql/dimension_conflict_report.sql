-- Natural keys whose records disagree on attributes.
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
SELECT 'customer' AS dimension, nk AS natural_key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT nk, a0, a1, a2, a3, a4, a5, a6, a7, a8, count(*) AS n FROM (SELECT CAST(sale_customer_id AS VARCHAR) AS nk, customer_first_name AS a0, customer_last_name AS a1, customer_age AS a2, customer_email AS a3, customer_country AS a4, customer_postal_code AS a5, customer_pet_type AS a6, customer_pet_name AS a7, customer_pet_breed AS a8 FROM typed WHERE sale_customer_id IS NOT NULL) GROUP BY ALL)
GROUP BY nk HAVING count(*) > 1
UNION ALL
SELECT 'product' AS dimension, nk AS natural_key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT nk, a0, a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, a11, a12, a13, count(*) AS n FROM (SELECT CAST(sale_product_id AS VARCHAR) AS nk, product_name AS a0, product_category AS a1, product_price AS a2, product_weight AS a3, product_color AS a4, product_size AS a5, product_brand AS a6, product_material AS a7, product_description AS a8, product_rating AS a9, product_reviews AS a10, CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END AS a11, CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END AS a12, pet_category AS a13 FROM typed WHERE sale_product_id IS NOT NULL) GROUP BY ALL)
GROUP BY nk HAVING count(*) > 1
UNION ALL
SELECT 'seller' AS dimension, nk AS natural_key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT nk, a0, a1, a2, a3, a4, count(*) AS n FROM (SELECT CAST(sale_seller_id AS VARCHAR) AS nk, seller_first_name AS a0, seller_last_name AS a1, seller_email AS a2, seller_country AS a3, seller_postal_code AS a4 FROM typed WHERE sale_seller_id IS NOT NULL) GROUP BY ALL)
GROUP BY nk HAVING count(*) > 1
UNION ALL
SELECT 'store' AS dimension, nk AS natural_key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT nk, a0, a1, a2, a3, a4, a5, count(*) AS n FROM (SELECT CAST(store_name AS VARCHAR) AS nk, store_location AS a0, store_city AS a1, store_state AS a2, store_country AS a3, store_phone AS a4, store_email AS a5 FROM typed WHERE store_name IS NOT NULL) GROUP BY ALL)
GROUP BY nk HAVING count(*) > 1
UNION ALL
SELECT 'supplier' AS dimension, nk AS natural_key, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT nk, a0, a1, a2, a3, a4, a5, count(*) AS n FROM (SELECT CAST(supplier_name AS VARCHAR) AS nk, supplier_contact AS a0, supplier_email AS a1, supplier_phone AS a2, supplier_address AS a3, supplier_city AS a4, supplier_country AS a5 FROM typed WHERE supplier_name IS NOT NULL) GROUP BY ALL)
GROUP BY nk HAVING count(*) > 1
