-- Dimension values beyond their declared width or size.
SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE length(email) > 200) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'postal_code' AS column_name, CAST(count(*) FILTER (WHERE length(postal_code) > 50) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'pet_type' AS column_name, CAST(count(*) FILTER (WHERE length(pet_type) > 50) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'pet_name' AS column_name, CAST(count(*) FILTER (WHERE length(pet_name) > 100) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'pet_breed' AS column_name, CAST(count(*) FILTER (WHERE length(pet_breed) > 100) AS BIGINT) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE length(name) > 200) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE length(color) > 100) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE length(size) > 50) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'brand' AS column_name, CAST(count(*) FILTER (WHERE length(brand) > 100) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'material' AS column_name, CAST(count(*) FILTER (WHERE length(material) > 100) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'pet_category' AS column_name, CAST(count(*) FILTER (WHERE length(pet_category) > 100) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product', 'price', CAST(count(*) FILTER (WHERE abs(price) >= 100000000) AS BIGINT) FROM dim_product
UNION ALL
SELECT 'dim_product', 'weight', CAST(count(*) FILTER (WHERE abs(weight) >= 100000000) AS BIGINT) FROM dim_product
UNION ALL
SELECT 'dim_product', 'rating', CAST(count(*) FILTER (WHERE abs(rating) >= 100) AS BIGINT) FROM dim_product
UNION ALL
SELECT 'dim_seller' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) AS violations FROM dim_seller
UNION ALL
SELECT 'dim_seller' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) AS violations FROM dim_seller
UNION ALL
SELECT 'dim_seller' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE length(email) > 200) AS BIGINT) AS violations FROM dim_seller
UNION ALL
SELECT 'dim_seller' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS violations FROM dim_seller
UNION ALL
SELECT 'dim_seller' AS table_name, 'postal_code' AS column_name, CAST(count(*) FILTER (WHERE length(postal_code) > 50) AS BIGINT) AS violations FROM dim_seller
UNION ALL
SELECT 'dim_store' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE length(name) > 200) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'location' AS column_name, CAST(count(*) FILTER (WHERE length(location) > 200) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE length(state) > 100) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE length(phone) > 50) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_store' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE length(email) > 200) AS BIGINT) AS violations FROM dim_store
UNION ALL
SELECT 'dim_supplier' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE length(name) > 200) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'contact' AS column_name, CAST(count(*) FILTER (WHERE length(contact) > 200) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE length(email) > 200) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE length(phone) > 50) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE length(address) > 200) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations FROM dim_supplier
UNION ALL
SELECT 'dim_supplier' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS violations FROM dim_supplier
