-- NULL or repeated primary keys per star table.
SELECT 'fact_sales' AS table_name, CAST(sale_id AS BIGINT) AS key_value, count(*) AS row_count FROM fact_sales GROUP BY sale_id HAVING sale_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, CAST(date_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_date GROUP BY date_id HAVING date_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_customer' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_product' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_product GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_store' AS table_name, CAST(store_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_store GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_supplier' AS table_name, CAST(supplier_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_supplier GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_seller' AS table_name, CAST(seller_id AS BIGINT) AS key_value, count(*) AS row_count FROM dim_seller GROUP BY seller_id HAVING seller_id IS NULL OR count(*) > 1
