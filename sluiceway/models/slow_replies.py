"""Predict at arrival time whether a request will get a slow reply from the live service."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import DAY_MS, SECOND_MS, floor_div
from sluiceway.reports.replies import get_first_replies
from sluiceway.sources.scratch import leaves_only_its_result, materialize

_BANDS_PER_DOUBLING = 8
_REGULARIZATION = 1e-3


@leaves_only_its_result
def score_slow_replies(
    grants: DataFrame,
    replies: DataFrame,
    slow_ms: int = SECOND_MS,
    held_out_days: int = 3,
) -> DataFrame:
    """Return the ``slow`` label and ``score`` for each answered request in the log's last days.

    The score is the probability of a slow reply, from a logistic regression trained on earlier days.
    Features come from the request's limit and its throttle wait time, which reflects only the
    client's earlier arrivals and so leaks no future data.
    """
    examples = materialize(
        grants.join(get_first_replies(replies), "request_id", "left").select(
            "request_id",
            "quota_type",
            "burst",
            "wait_ms",
            floor_div("arrival_ms", DAY_MS).alias("day"),
            (F.col("reply_ms") > F.col("arrival_ms") + slow_ms).alias("slow"),
        )
    )
    last_day = examples.agg(F.max("day")).first()[0]
    is_held_out = F.col("day") + held_out_days > F.lit(last_day)
    labelled = examples.where(F.col("slow").isNotNull())
    probability = _fit_model(labelled.where(~is_held_out), _build_features(slow_ms))
    return labelled.where(is_held_out).select(
        "request_id", "quota_type", "slow", probability.alias("score")
    )


def _build_features(slow_ms: int) -> list[Column]:
    """Build low-cardinality features so that many examples share a feature vector."""
    wait = F.col("wait_ms")
    binned_log_wait = (
        F.round(F.log2(wait + 1) * _BANDS_PER_DOUBLING) / _BANDS_PER_DOUBLING
    )
    indicators = (wait > threshold for threshold in (0, slow_ms // 2, slow_ms))
    return [
        feature.cast("double")
        for feature in (binned_log_wait, *indicators, F.round(F.log2("burst")))
    ]


def _fit_model(training: DataFrame, features: list[Column]) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Examples are counted per feature combination, giving at most a few thousand weighted rows.
    Fitting these in a single partition is exact and deterministic.
    """
    feature_counts = materialize(
        training.groupBy(F.array(*features).alias("values"), "slow").agg(
            F.count("*").alias("n")
        )
    )
    class_counts = dict(feature_counts.groupBy("slow").sum("n").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    weighted_examples = (
        feature_counts.coalesce(1)
        .sortWithinPartitions("values", "slow")
        .withColumns(
            {
                "features": array_to_vector("values"),
                "label": F.col("slow").cast("double"),
            }
        )
    )
    model = LogisticRegression(weightCol="n", regParam=_REGULARIZATION).fit(
        weighted_examples
    )
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
