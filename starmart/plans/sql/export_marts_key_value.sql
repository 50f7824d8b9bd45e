-- Every filled field of the six report marts, as text.
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_product_sales:' || CAST(product_id AS VARCHAR) AS record_key, CAST(product_name AS VARCHAR) AS product_name, CAST(product_category AS VARCHAR) AS product_category, CAST(CAST(total_revenue AS DECIMAL(18,2)) AS VARCHAR) AS total_revenue, CAST(total_quantity AS VARCHAR) AS total_quantity, CAST(CAST(avg_rating AS DECIMAL(18,2)) AS VARCHAR) AS avg_rating, CAST(total_reviews AS VARCHAR) AS total_reviews, CAST(sales_rank AS VARCHAR) AS sales_rank FROM {report_product_sales})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
UNION ALL
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_customer_sales:' || CAST(customer_id AS VARCHAR) AS record_key, CAST(full_name AS VARCHAR) AS full_name, CAST(country AS VARCHAR) AS country, CAST(CAST(total_purchases AS DECIMAL(18,2)) AS VARCHAR) AS total_purchases, CAST(orders_count AS VARCHAR) AS orders_count, CAST(CAST(avg_check AS DECIMAL(18,2)) AS VARCHAR) AS avg_check, CAST(sales_rank AS VARCHAR) AS sales_rank FROM {report_customer_sales})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
UNION ALL
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_time_sales:' || printf('%04d-%02d', coalesce(year, 0), coalesce(month, 0)) AS record_key, CAST(CAST(monthly_revenue AS DECIMAL(18,2)) AS VARCHAR) AS monthly_revenue, CAST(monthly_orders AS VARCHAR) AS monthly_orders, CAST(CAST(avg_order_size AS DECIMAL(18,2)) AS VARCHAR) AS avg_order_size, CAST(CAST(yearly_revenue AS DECIMAL(18,2)) AS VARCHAR) AS yearly_revenue FROM {report_time_sales})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
UNION ALL
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_store_sales:' || CAST(store_id AS VARCHAR) AS record_key, CAST(store_name AS VARCHAR) AS store_name, CAST(city AS VARCHAR) AS city, CAST(country AS VARCHAR) AS country, CAST(CAST(total_revenue AS DECIMAL(18,2)) AS VARCHAR) AS total_revenue, CAST(total_orders AS VARCHAR) AS total_orders, CAST(CAST(avg_check AS DECIMAL(18,2)) AS VARCHAR) AS avg_check, CAST(sales_rank AS VARCHAR) AS sales_rank FROM {report_store_sales})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
UNION ALL
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_supplier_sales:' || CAST(supplier_id AS VARCHAR) AS record_key, CAST(supplier_name AS VARCHAR) AS supplier_name, CAST(supplier_country AS VARCHAR) AS supplier_country, CAST(CAST(total_revenue AS DECIMAL(18,2)) AS VARCHAR) AS total_revenue, CAST(CAST(avg_product_price AS DECIMAL(18,2)) AS VARCHAR) AS avg_product_price, CAST(orders_count AS VARCHAR) AS orders_count, CAST(sales_rank AS VARCHAR) AS sales_rank FROM {report_supplier_sales})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
UNION ALL
SELECT record_key, field, value FROM (UNPIVOT (SELECT 'report_product_quality:' || CAST(product_id AS VARCHAR) AS record_key, CAST(product_name AS VARCHAR) AS product_name, CAST(product_category AS VARCHAR) AS product_category, CAST(CAST(avg_rating AS DECIMAL(18,2)) AS VARCHAR) AS avg_rating, CAST(total_reviews AS VARCHAR) AS total_reviews, CAST(total_sales_qty AS VARCHAR) AS total_sales_qty, CAST(CAST(total_revenue AS DECIMAL(18,2)) AS VARCHAR) AS total_revenue, CAST(rating_category AS VARCHAR) AS rating_category FROM {report_product_quality})
  ON COLUMNS(* EXCLUDE record_key) INTO NAME field VALUE value)
