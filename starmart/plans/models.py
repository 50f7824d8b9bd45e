"""Fitted models over the star: customer behaviour segments and a revenue forecast.

Both fit on aggregates that Spark computes from the fact first (one row per
customer, one row per category-month), so the model input is far smaller than
the fact and grows only with the number of customers or months.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize
from starmart.operators.totals import with_totals
from starmart.plans.analytics import customer_rfm

# --- customer segments ------------------------------------------------------

SEGMENT_FEATURES = ["_recency_filled", "_log_frequency", "_log_monetary"]


def _signed_log1p(c: Column) -> Column:
    """log(1 + |x|) with the sign of x: tames long-tailed counts and spend
    while keeping refunds (negative spend) on their own side of zero."""
    return F.signum(c) * F.log1p(F.abs(c))


def segment_features(rfm: DataFrame) -> DataFrame:
    """The clustering inputs of each customer of ``customer_rfm``."""
    return rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("_recency"),
        _signed_log1p(F.col("frequency").cast("double")).alias("_log_frequency"),
        _signed_log1p(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0))).alias("_log_monetary"),
    )


def fit_segments(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> PipelineModel:
    """Standardise the three features and fit k-means (k-means|| start, run on
    the executors; the driver only holds the k centres). A customer whose
    purchases carry no calendar date has no recency; it takes the mean recency."""
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["_recency"], outputCols=["_recency_filled"], strategy="mean"),
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(
                k=k, seed=seed, maxIter=max_iter, tol=1e-6, initMode="k-means||",
                featuresCol="_scaled", predictionCol="_cluster",
            ),
        ]
    )
    return pipeline.fit(features)


def customer_segments_kmeans(fact: DataFrame, dates: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each buying customer's behaviour segment from k-means over recency,
    frequency and spend.

    Cluster numbers from k-means are arbitrary, so segments are renumbered 1..k
    by the clusters' mean spend, then mean frequency, then recency (most
    recent first): segment k holds the highest spenders.
    """
    features = materialize(segment_features(customer_rfm(fact, dates)))
    model = fit_segments(features, k, seed)
    assigned = model.transform(features)
    profile = assigned.groupBy("_cluster").agg(
        F.avg("_log_monetary").alias("_m"), F.avg("_log_frequency").alias("_f"), F.avg("_recency").alias("_r")
    )
    # At most k rows: ordering them in one task and broadcasting is bounded by k.
    numbered = profile.select(
        "_cluster",
        F.row_number().over(Window.orderBy("_m", "_f", F.desc("_r"), "_cluster")).cast("int").alias("segment"),
    )
    return assigned.join(F.broadcast(numbered), "_cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", "segment"
    )


# --- revenue forecast -------------------------------------------------------

SEASONAL_MIN_MONTHS = 24


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value (products without a category
    form their own category), keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def category_month_series(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Exact revenue per category and month index (``year * 12 + month - 1``),
    every month from the category's first sale to the last month with any sale
    present, months without sales as 0."""
    per_product_day = (
        fact.where(F.col("product_id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("product_id", "date_id")
        .agg(F.sum("total_price").alias("_rev"))
    )
    monthly = (
        per_product_day.join(products.select("product_id", F.col("category").alias("product_category")), "product_id")
        .join(dates.select("date_id", "year", "month"), "date_id")
        .groupBy("product_category", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
        .agg(F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"))
    )
    monthly = materialize(monthly)
    last = monthly.agg(F.max("_m").alias("_last"))
    spans = with_totals(monthly.groupBy("product_category").agg(F.min("_m").alias("_first")), last)
    # One row per category and month of its span: categories x months, not data volume.
    calendar = spans.select(
        "product_category", "_first", F.explode(F.sequence("_first", "_last")).alias("_m")
    )
    return _join_null_safe(calendar, monthly, ["product_category", "_m"], "left").select(
        "product_category",
        "_m",
        (F.col("_m") - F.col("_first")).cast("double").alias("_t"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("_y"),
    )


def revenue_forecast(
    fact: DataFrame, products: DataFrame, dates: DataFrame, horizon: int = 3
) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last month with
    sales, per product category.

    Model: a least-squares linear trend over the category's monthly history,
    times a multiplicative calendar-month index once the category has at least
    two years of history (sum of actuals over sum of trend values for that
    calendar month, normalised to average 1 over the months present). Forecasts
    are floored at 0. Every fit is an aggregate per category.
    """
    series = materialize(category_month_series(fact, products, dates))
    fit = series.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_t").alias("_st"),
        F.sum("_y").alias("_sy"),
        F.sum(F.col("_t") * F.col("_y")).alias("_sty"),
        F.sum(F.col("_t") * F.col("_t")).alias("_stt"),
        F.max("_m").alias("_last_m"),
        F.max("_t").alias("_last_t"),
    )
    denom = F.col("_n") * F.col("_stt") - F.col("_st") * F.col("_st")
    slope = F.when(denom != 0, (F.col("_n") * F.col("_sty") - F.col("_st") * F.col("_sy")) / denom).otherwise(
        F.lit(0.0)
    )
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("_sy") - F.col("slope") * F.col("_st")) / F.col("_n")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("_t")
    by_month = (
        _join_null_safe(series, fit.select("product_category", "slope", "intercept", "_n"), ["product_category"])
        .where(F.col("_n") >= SEASONAL_MIN_MONTHS)
        .groupBy("product_category", (F.col("_m") % 12 + 1).alias("month"))
        .agg(F.sum("_y").alias("_actual"), F.sum(trend).alias("_trend"))
        .withColumn("_raw_index", F.when(F.col("_trend") > 0, F.col("_actual") / F.col("_trend")))
    )
    norm = by_month.groupBy("product_category").agg(F.avg("_raw_index").alias("_mean_index"))
    index = _join_null_safe(by_month, norm, ["product_category"]).select(
        "product_category",
        "month",
        F.when(F.col("_mean_index") > 0, F.col("_raw_index") / F.col("_mean_index")).alias("seasonal_index"),
    )
    ahead = fit.select(
        "product_category",
        "slope",
        "intercept",
        F.col("_n").alias("history_months"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
        "_last_m",
        "_last_t",
    ).select(
        "*",
        (F.col("_last_m") + F.col("horizon")).alias("_m"),
        (F.col("intercept") + F.col("slope") * (F.col("_last_t") + F.col("horizon"))).alias("_trend"),
    ).withColumn("month", (F.col("_m") % 12 + 1).cast("int"))
    out = _join_null_safe(ahead, index, ["product_category", "month"], "left").withColumn(
        "seasonal_index", F.coalesce("seasonal_index", F.lit(1.0))
    )
    return out.select(
        "product_category",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        "month",
        F.col("horizon").cast("int").alias("horizon"),
        F.round(F.greatest(F.col("_trend") * F.col("seasonal_index"), F.lit(0.0)), 2).alias("forecast_revenue"),
        F.round("_trend", 2).alias("trend_revenue"),
        "seasonal_index",
        F.col("history_months").cast("int").alias("history_months"),
    )
