"""Stockroom demand models: forecasting of issued quantities and clustering by SKU mix."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from math import inf

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.analytics.stockrooms import total_qty
from linentrace.domain import SKU_IDS
from linentrace.sources.files import materialize

# Forecast hyperparameter grid: the half-life of the exponential decay in days, and the weight that
# shrinks a stockroom's SKU mix towards the mix across all stockrooms.
_HALF_LIFE_DAYS = (inf, 56.0, 28.0, 14.0)
_POOLING_WEIGHTS = (0.0, 0.25, 0.5)
_PARAM_GRID = tuple(product(_HALF_LIFE_DAYS, _POOLING_WEIGHTS))


@dataclass(frozen=True)
class Forecast:
    """Forecasts per stockroom and SKU, and a single row of evaluation metrics."""

    quantities: DataFrame
    quality: DataFrame


@dataclass(frozen=True)
class Segments:
    """The segment assigned to each stockroom, and each segment's mean share of every SKU."""

    stockrooms: DataFrame
    mixes: DataFrame


def forecast_demand(issues: DataFrame, start: date, days: int = 14) -> Forecast:
    """Forecast issued quantities for the ``days`` days from ``start``, training only on earlier issues.

    The model is an exponentially weighted daily rate, tuned by backtesting on the ``days`` days before
    ``start``. The quality row compares it with a naive baseline that repeats that earlier period.
    """
    issues_in_range = issues.filter(F.col("entry_day") < F.lit(start + timedelta(days)))
    daily = issues_in_range.groupBy("warehouse_id", "sku_name", "entry_day").agg(
        total_qty(F.lit(True)).alias("qty")
    )
    daily = materialize(daily, "daily-issues")

    backtest = _build_candidate_forecasts(daily, start - timedelta(days), days)
    errors = backtest.agg(
        *[
            _mean_absolute_error(F.col("candidates")[index])
            for index in range(len(_PARAM_GRID))
        ]
    ).first()
    best_index = min(range(len(_PARAM_GRID)), key=lambda index: errors[index] or 0.0)

    quantities = _build_candidate_forecasts(daily, start, days).withColumn(
        "forecast_qty", F.col("candidates")[best_index]
    )
    quantities = materialize(quantities.drop("candidates"), "forecast")
    half_life, pooling = _PARAM_GRID[best_index]
    quality = quantities.agg(
        F.count("*").alias("n_rows"),
        _mean_absolute_error(F.col("forecast_qty")).alias("model_error"),
        _mean_absolute_error(F.col("previous_qty")).alias("baseline_error"),
        F.lit(None if half_life == inf else half_life)
        .cast("double")
        .alias("half_life_days"),
        F.lit(pooling).alias("pooling"),
    )
    return Forecast(quantities, quality)


def _mean_absolute_error(forecast: Column) -> Column:
    return F.avg(F.abs(forecast.cast("double") - F.col("actual_qty")))


def _build_candidate_forecasts(daily: DataFrame, start: date, days: int) -> DataFrame:
    """Return one forecast per parameter combination for each stockroom and SKU with history.

    Each row also has the actual totals for the periods before and after ``start``.
    """
    age_days = F.datediff(F.lit(start), "entry_day")
    weights = [
        F.when(age_days > 0, F.pow(0.5, age_days / half_life)).otherwise(0.0)
        for half_life in _HALF_LIFE_DAYS
    ]
    weighted_qty = F.array(*[F.sum(weight * F.col("qty")) for weight in weights])
    history = daily.filter(age_days > 0)
    # Both aggregates are small enough to collect or broadcast: one row of weight totals and one row per SKU.
    weight_totals = (
        history.select("entry_day")
        .distinct()
        .agg(F.array(*map(F.sum, weights)))
        .first()[0]
    )
    sku_totals = history.groupBy("sku_name").agg(weighted_qty.alias("of_sku"))
    series = (
        daily.groupBy("warehouse_id", "sku_name")
        .agg(
            total_qty(age_days.between(1, days))
            .try_cast("bigint")
            .alias("previous_qty"),
            total_qty(age_days.between(1 - days, 0))
            .try_cast("bigint")
            .alias("actual_qty"),
            weighted_qty.alias("own"),
            F.bool_or(age_days > 0).alias("has_history"),
        )
        .filter("has_history")
        .join(F.broadcast(sku_totals), "sku_name")
    )
    stockroom_window = Window.partitionBy("warehouse_id")

    def build_forecast(half_life: float, pooling: float) -> Column:
        index = _HALF_LIFE_DAYS.index(half_life)
        local_qty = F.col("own")[index]
        global_qty = F.col("of_sku")[index]
        pooled_qty = F.sum(local_qty).over(stockroom_window) * F.try_divide(
            global_qty, F.sum(global_qty).over(stockroom_window)
        )
        daily_rate = F.try_divide(
            (1 - pooling) * local_qty + pooling * pooled_qty,
            F.lit(weight_totals[index]),
        )
        return F.coalesce(daily_rate * days, F.lit(0.0))

    candidates = F.array(*[build_forecast(*params) for params in _PARAM_GRID]).alias(
        "candidates"
    )
    return series.select(
        "warehouse_id", "sku_name", "previous_qty", "actual_qty", candidates
    )


def segment_stockrooms(
    issues: DataFrame, n_segments: int = 4, restarts: int = 3
) -> Segments:
    """Cluster stockrooms by SKU mix, using the best of ``restarts`` k-means runs.

    ``distance`` is the Euclidean distance from a stockroom's mix to the centroid of its segment.
    """
    totals = issues.groupBy("warehouse_id").agg(
        total_qty(F.lit(True)).alias("issued_qty"),
        *[
            total_qty(F.col("sku_name") == sku).cast("double").alias(sku)
            for sku in SKU_IDS
        ],
    )
    shares = F.array(*[F.col(sku) / F.col("issued_qty") for sku in SKU_IDS])
    mixes = materialize(
        totals.select(
            "warehouse_id", F.col("issued_qty").try_cast("bigint"), shares.alias("mix")
        ),
        "mixes",
    )
    assignments = _assign_clusters(mixes, n_segments, restarts)
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("n_stockrooms"),
        *[F.avg(F.col("mix")[index]).alias(sku) for index, sku in enumerate(SKU_IDS)],
    )
    centroids = materialize(centroids, "segment-means")
    distance = F.sqrt(
        sum(
            (F.col("mix")[index] - F.col(sku)) ** 2 for index, sku in enumerate(SKU_IDS)
        )
    )
    # Safe to broadcast: one row per segment.
    stockrooms = assignments.join(F.broadcast(centroids), "segment").select(
        "warehouse_id", "issued_qty", "segment", distance.alias("distance")
    )
    return Segments(stockrooms, centroids)


def _assign_clusters(mixes: DataFrame, n_segments: int, restarts: int) -> DataFrame:
    if mixes.isEmpty():
        return mixes.withColumn("segment", F.lit(0))
    features = mixes.withColumn("features", array_to_vector("mix"))
    kmeans = KMeans(
        k=n_segments, maxIter=100, tol=1e-6, initSteps=n_segments - 1, solver="row"
    )
    models = [kmeans.setSeed(seed).fit(features) for seed in range(restarts)]
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.setPredictionCol("segment").transform(features).drop("features")
