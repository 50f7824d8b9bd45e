"""The six report marts built from the star schema.

Each mart aggregates the fact by its entity key first (Spark combines
map-side, so a hot product or store costs one partial row per partition),
then joins the one-row-per-key aggregate to its dimension. Money stays
decimal until the final projection, where it is rounded half away from zero
and cast to double. Ranks are global ranks computed range by range
(``global_rank``), so ranking every customer never funnels into one task.

The ``*_exact`` builders return the marts in decimal form; the business
questions in ``questions.py`` start from them so that their sums and
comparisons stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import round_money, safe_ratio
from starmart.functions.text import full_name, threshold_label
from starmart.operators.ranking import global_rank
from starmart.operators.totals import with_totals

_MONEY_COLUMNS = {
    "total_revenue", "total_purchases", "avg_check", "monthly_revenue", "avg_order_size",
    "yearly_revenue", "avg_product_price",
}


def as_published(df: DataFrame, columns: list[str]) -> DataFrame:
    """Final projection of a mart: money as double, ratings as double, counts as bigint."""
    out = []
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        if c in _MONEY_COLUMNS or c == "avg_rating":
            out.append(F.col(c).cast("double").alias(c))
        elif c in ("total_reviews", "total_quantity", "total_sales_qty", "sales_rank") or dtype == "long":
            out.append(F.col(c).cast("long").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# --- sums of the fact --------------------------------------------------------

#: What every mart is made of. Each adds up, so sums of parts of the fact can be summed again.
SUMS = ["revenue", "units", "unit_prices", "priced", "paid", "orders"]
#: The keys by which ``fact_totals`` groups the fact.
GRAINS = {"product": ["product_id", "supplier_id"], "customer": ["customer_id"], "date": ["date_id"], "store": ["store_id"]}


def _measured(sales: DataFrame) -> DataFrame:
    """Facts with the columns of ``SUMS``; sums of facts stay as they are."""
    if SUMS[0] in sales.columns:
        return sales
    known = [F.when(F.col(c).isNotNull(), 1).otherwise(0).cast("long") for c in ("unit_price", "total_price", "sale_id")]
    return sales.withColumns(dict(zip(SUMS, [F.col("total_price"), F.col("quantity").cast("long"), F.col("unit_price"), *known])))


def sums_by(sales: DataFrame, key: str) -> DataFrame:
    """``SUMS`` per non-NULL ``key``. ``sales`` are facts or their sums."""
    return _measured(sales).where(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(c).alias(c) for c in SUMS])


def fact_totals(sales: DataFrame) -> DataFrame:
    """``SUMS`` of the fact for every grain in ``GRAINS``, from a single scan.
    ``grain`` names the grain; the keys of the others are NULL."""
    keys = [k for of in GRAINS.values() for k in of]
    # A grouping id has a bit for each key, set where the key is left out.
    ids = {sum(2 ** (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in of): grain for grain, of in GRAINS.items()}
    grain = F.coalesce(*[F.when(F.col("_grouping") == i, F.lit(name)) for i, name in ids.items()])
    sums = [F.sum(c).cast("decimal(28,2)" if c in ("revenue", "unit_prices") else "long").alias(c) for c in SUMS]
    grouped = _measured(sales).groupingSets([[F.col(k) for k in of] for of in GRAINS.values()], *keys)
    return grouped.agg(F.grouping_id().alias("_grouping"), *sums).select(grain.alias("grain"), *keys, *SUMS)


def add_totals(one: DataFrame, other: DataFrame) -> DataFrame:
    """``fact_totals`` of two parts of the fact, as one."""
    keys = ["grain", *(k for of in GRAINS.values() for k in of)]
    sums = [F.sum(c).cast(one.schema[c].dataType).alias(c) for c in SUMS]
    return one.unionByName(other).groupBy(*keys).agg(*sums)


# --- product ---------------------------------------------------------------

def product_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product with a dimension row: exact and rounded decimal revenue,
    units, and the dimension's name, category, rating and reviews (unranked)."""
    totals = sums_by(fact, "product_id").select("product_id", F.col("revenue").alias("revenue_exact"), F.col("units").alias("total_quantity"))
    joined = totals.join(
        products.select(
            "product_id",
            F.col("name").alias("product_name"),
            F.col("category").alias("product_category"),
            F.col("rating").alias("avg_rating"),
            F.col("reviews_count").cast("long").alias("total_reviews"),
        ),
        "product_id",
    ).withColumn("total_revenue", round_money("revenue_exact"))
    return joined


def product_sales_exact(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart in decimal form, ranked by rounded revenue."""
    return global_rank(product_totals(fact, products), "total_revenue", "sales_rank")


PRODUCT_SALES_COLUMNS = [
    "product_id", "product_name", "product_category", "total_revenue", "total_quantity",
    "avg_rating", "total_reviews", "sales_rank",
]


def report_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    return as_published(product_sales_exact(fact, products), PRODUCT_SALES_COLUMNS)


# --- customer --------------------------------------------------------------

def customer_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer with a dimension row: spend, orders, average check (unranked)."""
    totals = sums_by(fact, "customer_id").select("customer_id", F.col("revenue").alias("revenue_exact"), F.col("orders").alias("orders_count"))
    joined = (
        totals.join(
            customers.select(
                "customer_id", full_name("first_name", "last_name").alias("full_name"), "country"
            ),
            "customer_id",
        )
        .withColumn("total_purchases", round_money("revenue_exact"))
        .withColumn("avg_check", safe_ratio("total_purchases", "orders_count"))
    )
    return joined


def customer_sales_exact(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return global_rank(customer_totals(fact, customers), "total_purchases", "sales_rank")


CUSTOMER_SALES_COLUMNS = [
    "customer_id", "full_name", "country", "total_purchases", "orders_count", "avg_check", "sales_rank",
]


def report_customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return as_published(customer_sales_exact(fact, customers), CUSTOMER_SALES_COLUMNS)


# --- time ------------------------------------------------------------------

def monthly_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Exact per-month sums of the facts whose date_id is in the date dimension.

    The fact is pre-aggregated per date_id before the join, so the join sees at
    most one row per date and partition whatever the data volume.
    """
    return (
        sums_by(fact, "date_id").join(dates.select("date_id", "year", "month"), "date_id")
        .groupBy("year", "month")
        .agg(
            F.sum("revenue").alias("revenue_exact"),
            F.sum("orders").alias("monthly_orders"),
            F.sum("paid").alias("priced_orders"),
        )
    )


def time_sales_exact(fact: DataFrame, dates: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    months = monthly_totals(fact, dates)
    # One row per month: the per-year window holds at most twelve rows.
    year_total = F.sum("revenue_exact").over(Window.partitionBy("year"))
    return months.select(
        "year",
        "month",
        "revenue_exact",
        round_money("revenue_exact").alias("monthly_revenue"),
        "monthly_orders",
        safe_ratio("revenue_exact", "priced_orders").alias("avg_order_size"),
        round_money(year_total).alias("yearly_revenue"),
    )


TIME_SALES_COLUMNS = ["year", "month", "monthly_revenue", "monthly_orders", "avg_order_size", "yearly_revenue"]


def report_time_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return as_published(time_sales_exact(fact, dates), TIME_SALES_COLUMNS).orderBy("year", "month")


# --- store -----------------------------------------------------------------

def store_totals(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store with sales and a dimension row: revenue, orders, average check (unranked)."""
    totals = sums_by(fact, "store_id").select("store_id", F.col("revenue").alias("revenue_exact"), F.col("orders").alias("total_orders"))
    joined = (
        totals.join(
            stores.select("store_id", F.col("name").alias("store_name"), "city", "country"), "store_id"
        )
        .withColumn("total_revenue", round_money("revenue_exact"))
        .withColumn("avg_check", safe_ratio("total_revenue", "total_orders"))
    )
    return joined


def store_sales_exact(fact: DataFrame, stores: DataFrame) -> DataFrame:
    return global_rank(store_totals(fact, stores), "total_revenue", "sales_rank")


STORE_SALES_COLUMNS = [
    "store_id", "store_name", "city", "country", "total_revenue", "total_orders", "avg_check", "sales_rank",
]


def report_store_sales(fact: DataFrame, stores: DataFrame) -> DataFrame:
    return as_published(store_sales_exact(fact, stores), STORE_SALES_COLUMNS)


# --- supplier --------------------------------------------------------------

def supplier_facts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose product exists in the product dimension (a semi join: the
    product only filters and adds no columns or rows)."""
    return fact.join(products.select("product_id"), "product_id", "left_semi")


def supplier_totals(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier with counted sales and a dimension row (unranked)."""
    totals = sums_by(supplier_facts(fact, products), "supplier_id").select(
        "supplier_id", F.col("revenue").alias("revenue_exact"), F.col("orders").alias("orders_count"), F.col("unit_prices").alias("_price_sum"), F.col("priced").alias("_priced")
    )
    joined = (
        totals.join(
            suppliers.select(
                "supplier_id", F.col("name").alias("supplier_name"), F.col("country").alias("supplier_country")
            ),
            "supplier_id",
        )
        .withColumn("total_revenue", round_money("revenue_exact"))
        .withColumn("avg_product_price", safe_ratio("_price_sum", "_priced"))
    )
    return joined


def supplier_sales_exact(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    return global_rank(supplier_totals(fact, suppliers, products), "total_revenue", "sales_rank")


SUPPLIER_SALES_COLUMNS = [
    "supplier_id", "supplier_name", "supplier_country", "total_revenue", "avg_product_price",
    "orders_count", "sales_rank",
]


def report_supplier_sales(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    return as_published(supplier_sales_exact(fact, suppliers, products), SUPPLIER_SALES_COLUMNS)


# --- product quality -------------------------------------------------------

def product_quality_exact(product_sales: DataFrame) -> DataFrame:
    """Label each product of the product mart against the plain mean rating of
    the mart's products. ``rating * n >= sum`` is the exact form of
    ``rating >= sum / n``; a NULL rating is 'low'."""
    stats = product_sales.agg(
        F.sum("avg_rating").alias("_rating_sum"), F.count("avg_rating").alias("_rated")
    )
    return (
        with_totals(product_sales, stats)
        .withColumn(
            "rating_category",
            threshold_label(F.col("avg_rating") * F.col("_rated"), F.col("_rating_sum")),
        )
        .withColumnRenamed("total_quantity", "total_sales_qty")
        .drop("_rating_sum", "_rated")
    )


PRODUCT_QUALITY_COLUMNS = [
    "product_id", "product_name", "product_category", "avg_rating", "total_reviews", "total_sales_qty",
    "total_revenue", "rating_category",
]


def report_product_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    return as_published(product_quality_exact(product_sales_exact(fact, products)), PRODUCT_QUALITY_COLUMNS)


def build_marts(totals: DataFrame, star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts from the stored ``fact_totals`` and the dimensions. The
    fact itself is not read."""
    of = {grain: totals.where(F.col("grain") == grain).drop("grain") for grain in GRAINS}
    products = product_sales_exact(of["product"], star["dim_product"])
    return {
        "report_product_sales": as_published(products, PRODUCT_SALES_COLUMNS),
        "report_customer_sales": report_customer_sales(of["customer"], star["dim_customer"]),
        "report_time_sales": report_time_sales(of["date"], star["dim_date"]),
        "report_store_sales": report_store_sales(of["store"], star["dim_store"]),
        "report_supplier_sales": report_supplier_sales(of["product"], star["dim_supplier"], star["dim_product"]),
        "report_product_quality": as_published(product_quality_exact(products), PRODUCT_QUALITY_COLUMNS),
    }
