"""Business questions answered from the marts.

Each question starts from a mart in decimal form, so sums, shares and
comparisons stay exact; money is cast to double only in the last projection.
Top-k questions rank with a plain ``rank()`` window filtered to k, which Spark
evaluates as a per-partition limit before the final single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import round_money
from starmart.operators.ranking import top_k
from starmart.operators.totals import with_totals
from starmart.plans import marts


def _share(part: str, total: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(total).cast("double"))


def _with_grand_total(df: DataFrame, column: str, name: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows."""
    return with_totals(df, df.agg(F.sum(column).alias(name)))


# --- products --------------------------------------------------------------

def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(marts.product_totals(fact, products), "total_revenue", "sales_rank", k)
    return ranked.select(
        "product_id", "product_name", F.col("total_revenue").cast("double"), "total_quantity", "sales_rank"
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = marts.product_totals(fact, products)
    return per_product.groupBy("product_category").agg(
        round_money(F.sum("revenue_exact")).cast("double").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("products"),
    )


def product_ratings(fact: DataFrame, products: DataFrame) -> DataFrame:
    return marts.product_totals(fact, products).select(
        "product_id", "product_name", F.col("avg_rating").cast("double"), "total_reviews"
    )


def rating_extremes(fact: DataFrame, products: DataFrame) -> DataFrame:
    rated = marts.product_totals(fact, products).where(F.col("avg_rating").isNotNull())
    bounds = rated.agg(F.max("avg_rating").alias("_hi"), F.min("avg_rating").alias("_lo"))
    with_bounds = with_totals(rated, bounds)
    cols = ["product_id", "extreme", "product_name", F.col("avg_rating").cast("double"),
            F.col("total_quantity").alias("total_sales_qty")]
    highest = with_bounds.where(F.col("avg_rating") == F.col("_hi")).withColumn("extreme", F.lit("highest"))
    lowest = with_bounds.where(F.col("avg_rating") == F.col("_lo")).withColumn("extreme", F.lit("lowest"))
    return highest.select(*cols).unionByName(lowest.select(*cols))


def rating_sales_correlation(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Population Pearson correlation; NULL for fewer than two products or a
    constant variable (built-in ``corr`` would raise there under ANSI mode)."""
    pairs = marts.product_totals(fact, products).where(
        F.col("avg_rating").isNotNull() & F.col("total_quantity").isNotNull()
    ).select(F.col("avg_rating").cast("double").alias("x"), F.col("total_quantity").cast("double").alias("y"))
    return pairs.agg(
        F.count(F.lit(1)).alias("products"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
    ).select("products", F.when(F.col("products") >= 2, F.col("correlation")).alias("correlation"))


def most_reviewed(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(marts.product_totals(fact, products), "total_reviews", "review_rank", k)
    return ranked.select("product_id", "product_name", "total_reviews", "review_rank")


# --- customers -------------------------------------------------------------

def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(marts.customer_totals(fact, customers), "total_purchases", "sales_rank", k)
    return ranked.select(
        "customer_id", "full_name", "country", F.col("total_purchases").cast("double"), "orders_count",
        "sales_rank",
    )


def customers_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_country = marts.customer_totals(fact, customers).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return _with_grand_total(per_country, "customers", "_population").select(
        "country", "customers", _share("customers", "_population").alias("share")
    )


def customer_avg_check(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return marts.customer_totals(fact, customers).select(
        "customer_id", "orders_count", F.col("avg_check").cast("double")
    )


# --- time ------------------------------------------------------------------

def sales_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return marts.report_time_sales(fact, dates).select(
        "year", "month", "monthly_revenue", "monthly_orders", "yearly_revenue"
    )


def monthly_order_size(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return marts.report_time_sales(fact, dates).select("year", "month", "avg_order_size")


def period_comparison(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each month against the calendar month before and the same month a year
    before, matched by month number (``year * 12 + month``), so a missing month
    gives NULL rather than the nearest earlier row."""
    months = marts.time_sales_exact(fact, dates).select(
        "year", "month", "monthly_revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_m")
    )
    prev = months.select((F.col("_m") + 1).alias("_m"), F.col("monthly_revenue").alias("prev_month_revenue"))
    last_year = months.select(
        (F.col("_m") + 12).alias("_m"), F.col("monthly_revenue").alias("prev_year_revenue")
    )
    return (
        months.join(prev, "_m", "left")
        .join(last_year, "_m", "left")
        .select(
            "year",
            "month",
            F.col("monthly_revenue").cast("double"),
            F.col("prev_month_revenue").cast("double"),
            (F.col("monthly_revenue") - F.col("prev_month_revenue")).cast("double").alias("mom_change"),
            F.col("prev_year_revenue").cast("double"),
            (F.col("monthly_revenue") - F.col("prev_year_revenue")).cast("double").alias("yoy_change"),
        )
        .orderBy("year", "month")
    )


# --- stores ----------------------------------------------------------------

def top_stores(fact: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(marts.store_totals(fact, stores), "total_revenue", "sales_rank", k)
    return ranked.select(
        "store_id", "store_name", "city", "country", F.col("total_revenue").cast("double"), "sales_rank"
    )


def store_avg_check(fact: DataFrame, stores: DataFrame) -> DataFrame:
    return marts.store_totals(fact, stores).select("store_id", "total_orders", F.col("avg_check").cast("double"))


def sales_by_geography(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, orders and stores per (country, city), per country and overall,
    from one ``rollup``; ``grouping_id`` tells a subtotal from a NULL city."""
    per_store = marts.store_totals(fact, stores)
    rolled = per_store.rollup("country", "city").agg(
        F.grouping_id().alias("_level"),
        round_money(F.sum("revenue_exact")).cast("double").alias("revenue"),
        F.sum("total_orders").alias("orders"),
        F.count(F.lit(1)).alias("stores"),
    )
    level = F.when(F.col("_level") == 0, F.lit("city")).when(F.col("_level") == 1, F.lit("country")).otherwise(
        F.lit("total")
    )
    return rolled.select(level.alias("level"), "country", "city", "revenue", "orders", "stores")


# --- suppliers -------------------------------------------------------------

def top_suppliers(fact: DataFrame, suppliers: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(marts.supplier_totals(fact, suppliers, products), "total_revenue", "sales_rank", k)
    return ranked.select(
        "supplier_id", "supplier_name", "supplier_country", F.col("total_revenue").cast("double"), "sales_rank"
    )


def supplier_avg_price(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    return marts.supplier_totals(fact, suppliers, products).select(
        "supplier_id", F.col("avg_product_price").cast("double")
    )


def sales_by_supplier_country(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    per_country = marts.supplier_totals(fact, suppliers, products).groupBy("supplier_country").agg(
        F.sum("revenue_exact").alias("_rev"), F.count(F.lit(1)).alias("suppliers")
    )
    return _with_grand_total(per_country, "_rev", "_all").select(
        "supplier_country",
        round_money("_rev").cast("double").alias("total_revenue"),
        "suppliers",
        _share("_rev", "_all").alias("share"),
    )
