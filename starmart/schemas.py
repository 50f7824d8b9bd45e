"""Column lists and Spark schemas for the three layers of the sales model.

Raw layer: the 50 text fields of a sale CSV record plus its source columns.
Flat layer: the same record with numbers typed (dates stay text).
Star layer: six dimensions and one fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed header of a sale CSV file, in file order.
RAW_FIELDS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

# Where each record came from: file name, file landing time, 1-based record number.
SOURCE_FIELDS = ["src_file", "src_mtime", "src_row"]

# Order in which records arrived; "first record of a key" means least in this order.
SOURCE_ORDER = ["src_mtime", "src_file", "src_row"]

DECIMAL_MONEY = T.DecimalType(18, 2)
DECIMAL_RATING = T.DecimalType(3, 1)

# Numeric columns of the flat table and their types; every other raw field stays text.
FLAT_NUMERIC_TYPES: dict[str, T.DataType] = {
    "id": T.LongType(),
    "customer_age": T.IntegerType(),
    "product_price": DECIMAL_MONEY,
    "product_quantity": T.IntegerType(),
    "sale_customer_id": T.LongType(),
    "sale_seller_id": T.LongType(),
    "sale_product_id": T.LongType(),
    "sale_quantity": T.IntegerType(),
    "sale_total_price": DECIMAL_MONEY,
    "product_weight": DECIMAL_MONEY,
    "product_rating": DECIMAL_RATING,
    "product_reviews": T.IntegerType(),
}

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

RAW_RECORD_SCHEMA = T.StructType(
    RAW_CSV_SCHEMA.fields
    + [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_mtime", T.TimestampType(), True),
        T.StructField("src_row", T.LongType(), True),
    ]
)

FLAT_SCHEMA = T.StructType(
    [T.StructField(c, FLAT_NUMERIC_TYPES.get(c, T.StringType()), True) for c in RAW_FIELDS]
    + RAW_RECORD_SCHEMA.fields[-3:]
)

# Star tables: dimension name -> (key column, natural key in the flat table,
# {dimension column: flat column}) for the attribute-carrying dimensions.
CUSTOMER_ATTRS = {
    "first_name": "customer_first_name",
    "last_name": "customer_last_name",
    "age": "customer_age",
    "email": "customer_email",
    "country": "customer_country",
    "postal_code": "customer_postal_code",
    "pet_type": "customer_pet_type",
    "pet_name": "customer_pet_name",
    "pet_breed": "customer_pet_breed",
}
PRODUCT_ATTRS = {
    "name": "product_name",
    "category": "product_category",
    "price": "product_price",
    "weight": "product_weight",
    "color": "product_color",
    "size": "product_size",
    "brand": "product_brand",
    "material": "product_material",
    "description": "product_description",
    "rating": "product_rating",
    "reviews_count": "product_reviews",
    "release_date": "product_release_date",
    "expiry_date": "product_expiry_date",
    "pet_category": "pet_category",
}
SELLER_ATTRS = {
    "first_name": "seller_first_name",
    "last_name": "seller_last_name",
    "email": "seller_email",
    "country": "seller_country",
    "postal_code": "seller_postal_code",
}
STORE_ATTRS = {
    "location": "store_location",
    "city": "store_city",
    "state": "store_state",
    "country": "store_country",
    "phone": "store_phone",
    "email": "store_email",
}
SUPPLIER_ATTRS = {
    "contact": "supplier_contact",
    "email": "supplier_email",
    "phone": "supplier_phone",
    "address": "supplier_address",
    "city": "supplier_city",
    "country": "supplier_country",
}

DIM_DATE_COLUMNS = ["date_id", "full_date", "day", "month", "year", "quarter"]
FACT_COLUMNS = [
    "sale_id", "date_id", "customer_id", "product_id", "store_id", "supplier_id",
    "seller_id", "quantity", "unit_price", "total_price",
]

# Primary key of every star table.
STAR_KEYS = {
    "dim_date": "date_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_store": "store_id",
    "dim_supplier": "supplier_id",
    "fact_sales": "sale_id",
}
DIMENSION_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier"]
STAR_TABLES = DIMENSION_TABLES + ["fact_sales"]

# The fact's foreign keys: audit rule -> (fact column, dimension table).
FOREIGN_KEYS = {
    "fk_date": ("date_id", "dim_date"),
    "fk_customer": ("customer_id", "dim_customer"),
    "fk_product": ("product_id", "dim_product"),
    "fk_store": ("store_id", "dim_store"),
    "fk_supplier": ("supplier_id", "dim_supplier"),
    "fk_seller": ("seller_id", "dim_seller"),
}

MART_TABLES = [
    "report_product_sales",
    "report_customer_sales",
    "report_time_sales",
    "report_store_sales",
    "report_supplier_sales",
    "report_product_quality",
]

# Sort key each published mart is stored in.
MART_SORT_KEYS = {
    "report_product_sales": ["product_id"],
    "report_customer_sales": ["customer_id"],
    "report_time_sales": ["year", "month"],
    "report_store_sales": ["store_id"],
    "report_supplier_sales": ["supplier_id"],
    "report_product_quality": ["product_id"],
}
