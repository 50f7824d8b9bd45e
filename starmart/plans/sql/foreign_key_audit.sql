-- Fact rows whose non-NULL key has no dimension row, per foreign key.
SELECT 'fk_date' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date x WHERE x.date_id = f.date_id)
UNION ALL
SELECT 'fk_customer' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer x WHERE x.customer_id = f.customer_id)
UNION ALL
SELECT 'fk_product' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product x WHERE x.product_id = f.product_id)
UNION ALL
SELECT 'fk_store' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store x WHERE x.store_id = f.store_id)
UNION ALL
SELECT 'fk_supplier' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier x WHERE x.supplier_id = f.supplier_id)
UNION ALL
SELECT 'fk_seller' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_sales f WHERE f.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller x WHERE x.seller_id = f.seller_id)
