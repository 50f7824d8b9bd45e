"""Entry points over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``sale_records.parquet``, ``fact_sales.parquet``, ``dim_*.parquet``) and
returns a DataFrame. Jobs that read ``sale_records`` type it first, as
the ingest step would; jobs that read the star use the stored tables as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import etl
from starmart.functions.parsing import parse_whole
from starmart.operators import audits, sketches
from starmart.plans import analytics, baskets, exports, history, identity, marts, models, profiling, quality, questions, recommend, snowflake, star
from starmart.schemas import DIMENSION_TABLES, STAR_TABLES
from starmart.sources.tables import read_table, stored_table, write_table
from starmart.sources.workspace import new_workspace


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The typed flat sales table derived from the raw sale records."""
    return star.typed_sale_records(read_table(spark, folder, "sale_records"))


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --- star schema from sale records ------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(flat_sales(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(flat_sales(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(flat_sales(spark, folder))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_seller(flat_sales(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_store(flat_sales(spark, folder))


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_supplier(flat_sales(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat, target = flat_sales(spark, folder), new_workspace(spark, "fact_keys")
    return star.fact_from_flat(flat, stored_table(star.lookup_keys(flat), target, "keys"))


# --- marts over the stored star ---------------------------------------------

def report_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_product_sales(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"))


def report_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_customer_sales(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_customer"))


def report_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_time_sales(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_date"))


def report_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_store_sales(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_store"))


def report_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_supplier_sales(
        _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_supplier"), _t(spark, folder, "dim_product")
    )


def report_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return marts.report_product_quality(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"))


# --- business questions -----------------------------------------------------

def _fp(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_products(*_fp(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return questions.revenue_by_category(*_fp(spark, folder))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return questions.product_ratings(*_fp(spark, folder))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return questions.rating_extremes(*_fp(spark, folder))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return questions.rating_sales_correlation(*_fp(spark, folder))


def most_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    return questions.most_reviewed(*_fp(spark, folder))


def _fc(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_customer")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_customers(*_fc(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return questions.customers_by_country(*_fc(spark, folder))


def customer_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return questions.customer_avg_check(*_fc(spark, folder))


def _fd(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_date")


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    return questions.sales_trends(*_fd(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return questions.period_comparison(*_fd(spark, folder))


def monthly_order_size(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_order_size(*_fd(spark, folder))


def _fs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_store")


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_stores(*_fs(spark, folder))


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return questions.sales_by_geography(*_fs(spark, folder))


def store_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    return questions.store_avg_check(*_fs(spark, folder))


def _fsp(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_supplier"), _t(spark, folder, "dim_product")


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_suppliers(*_fsp(spark, folder))


def supplier_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return questions.supplier_avg_price(*_fsp(spark, folder))


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    return questions.sales_by_supplier_country(*_fsp(spark, folder))


# --- audits and record checks -----------------------------------------------

def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in STAR_TABLES}


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    star_tables = _star(spark, folder)
    return audits.foreign_key_violations(star_tables["fact_sales"], star_tables)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated keys of the fact. Such keys in a dimension make the star
    invalid: then ``StarIntegrityError`` is raised."""
    star_tables = _star(spark, folder)
    audits.assert_dimension_keys({name: df for name, df in star_tables.items() if name != "fact_sales"})
    return audits.primary_key_problems(star_tables)


def column_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.column_contract_violations(_star(spark, folder))


def validate_sale_records(spark: SparkSession, folder: str, write_to: str | None = None) -> DataFrame:
    """Rule counts. Into ``write_to``, by default a fresh folder in the workspace,
    go ``quarantined_sale_records`` (as read, with the rules they break) and
    ``accepted_sale_records`` (all others, typed)."""
    result = quality.validate_records(_t(spark, folder, "sale_records"))
    target = write_to or new_workspace(spark, "validation")
    write_table(result.quarantined, target, "quarantined_sale_records")
    write_table(result.accepted, target, "accepted_sale_records")
    return result.counts


def dimension_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_conflicts(flat_sales(spark, folder))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sale_ids(_t(spark, folder, "sale_records"), parse_whole("id"))


def profile_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_columns(_t(spark, folder, "sale_records"))


def discover_entity_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.entity_columns(flat_sales(spark, folder))


# --- one entity under several ids or names -----------------------------------

def link_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return identity.link_customers(flat_sales(spark, folder))


def merge_name_variants(spark: SparkSession, folder: str, write_to: str | None = None) -> DataFrame:
    """Each spelling of a store or supplier name and the name it is merged
    into. Into ``write_to``, by default a fresh folder in the workspace, go
    these rows (``name_variants``) and the star built on merged names:
    ``dim_date``, ``dim_store``, ``dim_supplier`` and ``fact_sales``."""
    target = write_to or new_workspace(spark, "merged_names")
    flat = flat_sales(spark, folder)
    variants = stored_table(identity.name_variants(flat, {"store": "store_name", "supplier": "supplier_name"}), target, "name_variants")
    write_table(identity.merged_star(flat, variants, lambda table, name: stored_table(table, target, name)), target, "fact_sales")
    return variants


# --- analytics over the star -----------------------------------------------

def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_performance(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_seller"))


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_month_revenue(
        _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"), _t(spark, folder, "dim_date")
    )


def price_deviation_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_deviation_by_product(*_fp(spark, folder))


def expired_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expired_product_sales(
        _t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"), _t(spark, folder, "dim_date")
    )


def monthly_seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_seasonality_index(*_fd(spark, folder))


def revenue_trend_3m(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_trend_3m(*_fd(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohorts(*_fd(spark, folder))


def category_supplier_mix(spark: SparkSession, folder: str) -> DataFrame:
    fact, suppliers, products = _fsp(spark, folder)
    return analytics.category_supplier_mix(fact, products, suppliers)


def customer_repeat_interval(spark: SparkSession, folder: str) -> DataFrame:
    fact, customers = _fc(spark, folder)
    return analytics.customer_repeat_interval(fact, customers, _t(spark, folder, "dim_date"))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_revenue(*_fd(spark, folder))


def discounted_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.discounted_sales_by_month(*_fd(spark, folder))


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_revenue_pareto(*_fp(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    fact, products = _fp(spark, folder)
    return analytics.revenue_change_drivers(fact, products, _t(spark, folder, "dim_date"))


def rfm_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rfm_customer_segments(*_fd(spark, folder))


def product_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity_pairs(_t(spark, folder, "fact_sales"))


# --- approximate answers -----------------------------------------------------

def approx_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    flat = flat_sales(spark, folder)
    return sketches.distinct_estimate(flat, ["customer_country"], "sale_customer_id", "customers")


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    fact = _t(spark, folder, "fact_sales").where("product_id IS NOT NULL")
    return sketches.distinct_estimate(fact, ["product_id"], "customer_id", "buyers", row_count="facts")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    fact, products = _fp(spark, folder)
    priced = fact.select("product_id", "total_price").join(
        products.select("product_id", F.col("category").alias("product_category")), "product_id"
    )
    return sketches.quantiles(
        priced, ["product_category"], "total_price", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_t(spark, folder, "fact_sales"), "product_id", "quantity", 0.01, "units_estimate")


# --- history -----------------------------------------------------------------

def customer_history_scd2(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the versioned customer table, write it (replacing an earlier one)
    under ``target`` (default: a fresh workspace folder) and return it."""
    versions = history.customer_versions(flat_sales(spark, folder))
    out = target or new_workspace(spark, "customer_history")
    write_table(versions, out, "customer_history")
    return read_table(spark, out, "customer_history")


# --- pipelines over stored tables --------------------------------------------

def build_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type the folder's sale records into a stored flat table, build the star
    from it into ``target`` (default: a fresh workspace folder) and return the
    row count of each written star table."""
    out = target or new_workspace(spark, "star")
    etl.ingest_raw_table(spark, read_table(spark, folder, "sale_records"), out)
    return etl.counts_frame(spark, etl.build_star_schema(spark, out, out))


def publish_sales_marts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the six marts of the folder's star into ``target`` (default: a
    fresh workspace folder) and return each mart's row count."""
    out = target or new_workspace(spark, "marts")
    return etl.counts_frame(spark, etl.publish_sales_marts(spark, folder, out))


def build_snowflake_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the snowflake of the folder's dimensions into ``target`` (default: a
    fresh workspace folder) and return the rows of its lookup tables."""
    out = target or new_workspace(spark, "snowflake")
    dimensions = {name: _t(spark, folder, name) for name in DIMENSION_TABLES}
    return snowflake.build_snowflake(dimensions, lambda table, name: stored_table(table, out, name))


def export_marts_key_value(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the folder's six marts as keyed fields into ``target`` (default: a
    fresh workspace folder), replacing an earlier export, and return them. The
    fact is read once."""
    out = target or new_workspace(spark, "key_value")
    with etl.all_marts(_star(spark, folder), out) as built:
        return stored_table(exports.key_value_records(built), out, "mart_records")


# --- fitted models -------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments_kmeans(*_fd(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    fact, products = _fp(spark, folder)
    return models.revenue_forecast(fact, products, _t(spark, folder, "dim_date"))


def recommend_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ten new products for every customer. How well each blend of related and
    popular products finds held-out purchases is written to ``target`` (default:
    a fresh workspace folder) as ``recommendation_hits``; the best blend is used."""
    fact, products = _fp(spark, folder)
    out = target or new_workspace(spark, "recommendations")
    bought = stored_table(recommend.first_purchases(fact, products, _t(spark, folder, "dim_date")), out, "first_purchases")
    hits = stored_table(recommend.held_out_hits(bought, products), out, "recommendation_hits")
    best = hits.orderBy(F.desc("hits"), "blend").first()
    return recommend.recommend(bought, *recommend.learn(bought, products), best["blend"])
