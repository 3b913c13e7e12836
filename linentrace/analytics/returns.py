"""Logistic regression model that predicts whether a picked item returns to a warehouse within a week."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.analytics.movement import picks_and_receipts
from linentrace.functions.times import timestamp_ntz_lit
from linentrace.operators.keyed import aggregate_by_key
from linentrace.operators.timeline import Timeline
from linentrace.sources.files import materialize

HORIZON = timedelta(days=7)

# Each pick's SKU and room are target-encoded with their historical return rates.
_FEATURES = ("sku_id", "listing_id")
_FOLDS = 5
# Pseudo-count of picks added to each group, which shrinks rare groups toward the global return rate.
_SMOOTHING_WEIGHT = 10


@dataclass(frozen=True)
class ReturnForecast:
    """The held-out picks with their predicted ``p_return``, and a single row of evaluation metrics."""

    picks: DataFrame
    quality: DataFrame


def label_picks(log: DataFrame, items: DataFrame) -> DataFrame:
    """Label each pick of a registered tag with whether the tag was ``returned`` within ``HORIZON``."""
    # A receipt with the same timestamp as a pick sorts first, so it does not count as that pick's return.
    events = picks_and_receipts(log).withColumn("is_pick", ~F.col("is_receipt"))
    timeline = Timeline.of(events, ["rfid_id"], ["received_at", "is_pick", "seq"])
    with_next_receipt = timeline.following(
        "back_at", F.when(F.col("is_receipt"), F.col("received_at"))
    ).to_frame()
    is_returned = F.coalesce(
        F.col("back_at") <= F.col("received_at") + F.lit(HORIZON), F.lit(False)
    )
    return (
        with_next_receipt.filter("is_pick")
        .join(items.select("rfid_id", "sku_id"), "rfid_id")
        .select(
            "seq", "rfid_id", "received_at", *_FEATURES, is_returned.alias("returned")
        )
    )


def forecast_returns(
    picks: DataFrame, start: datetime, end: datetime
) -> ReturnForecast:
    """Score the labelled ``picks`` in ``[start, end)``, training on those whose label is final by ``start``.

    The quality row reports the ROC AUC of the model and of a baseline that uses only the SKU's return rate.
    """
    picked_at = F.col("received_at")
    is_train = picked_at < timestamp_ntz_lit(start - HORIZON)
    is_test = (picked_at >= timestamp_ntz_lit(start)) & (
        picked_at < timestamp_ntz_lit(end)
    )
    # Training picks are encoded out-of-fold to prevent target leakage.
    fold = (
        F.when(is_train, F.pmod(F.xxhash64("rfid_id"), F.lit(_FOLDS)))
        .otherwise(_FOLDS)
        .cast("int")
    )
    picks = materialize(
        picks.filter(is_train | is_test).withColumn("fold", fold), "picks"
    )
    global_rate = (
        picks.filter(is_train).agg(F.avg(F.col("returned").cast("double"))).first()[0]
        or 0.0
    )

    encoded = picks
    for feature in _FEATURES:
        encoded = _add_target_encoding(
            encoded, picks.filter(is_train), feature, global_rate
        )
    scored = materialize(
        _fit_and_score(encoded.filter(is_train), encoded.filter(is_test), global_rate),
        "scores",
    )

    metrics = scored.agg(F.count("*").alias("n_rows")).withColumns(
        {
            "model_auc": area_under_roc(scored, "p_return", "returned").scalar(),
            "baseline_auc": area_under_roc(scored, "sku_id_share", "returned").scalar(),
        }
    )
    return ReturnForecast(
        scored.select("seq", "rfid_id", "returned", "p_return"), metrics
    )


def _add_target_encoding(
    picks: DataFrame, train_df: DataFrame, feature: str, global_rate: float
) -> DataFrame:
    """Add the raw and smoothed out-of-fold return rates for each value of ``feature``, computed from ``train_df``."""

    def out_of_fold_counts(fold: int) -> Column:
        is_other_fold = F.col("fold") != fold
        return F.struct(
            F.count_if(is_other_fold).alias("picks"),
            F.count_if(is_other_fold & F.col("returned")).alias("back"),
        )

    # Wrapping the key in a struct makes the join null-safe, so null is treated as its own category.
    group_key = F.struct(feature)
    fold_counts = F.array(*map(out_of_fold_counts, range(_FOLDS + 1))).alias("counts")
    group_counts = materialize(
        aggregate_by_key(
            train_df.withColumn("group", group_key), ["group"], fold_counts
        ),
        "shares",
    )
    n_picks, n_returned = (
        F.coalesce(F.get("counts", "fold")[name], F.lit(0))
        for name in ("picks", "back")
    )
    encodings = {
        f"{feature}_share": F.coalesce(
            F.try_divide(n_returned, n_picks), F.lit(global_rate)
        ),
        f"{feature}_smoothed": (n_returned + _SMOOTHING_WEIGHT * global_rate)
        / (n_picks + _SMOOTHING_WEIGHT),
    }
    joined = picks.withColumn("group", group_key).join(group_counts, "group", "left")
    return joined.withColumns(encodings).drop("group", "counts")


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, global_rate: float
) -> DataFrame:
    if not 0 < global_rate < 1:
        return test_df.withColumn("p_return", F.lit(global_rate))
    rates = [F.col(f"{feature}_smoothed") for feature in _FEATURES]
    log_odds = [F.log(rate / (1 - rate)) for rate in rates]
    features = array_to_vector(F.array(*log_odds))
    examples = train_df.select(
        features.alias("features"), F.col("returned").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    # Send only the coefficients to the executors: the fitted model references the session, which is not always serializable.
    margin = sum(
        value * weight
        for value, weight in zip(log_odds, model.coefficients.tolist(), strict=True)
    )
    return test_df.withColumn("p_return", 1 / (1 + F.exp(-margin - model.intercept)))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the ROC AUC as a single row. Ties count as half; the result is null unless both classes are present."""
    counts_by_score = df.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(F.col(label_col)).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    ranked = (
        Timeline.of(counts_by_score, [], ["score"])
        .total_before("beaten", F.col("negatives"))
        .to_frame()
    )
    u_statistic = F.sum(F.col("positives") * (F.col("beaten") + F.col("negatives") / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias("auc")
    )
