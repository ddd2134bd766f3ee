"""Predict which snapshots the directory will reject as invalid.

The model is a logistic regression over binary features of a snapshot's values. Its weights are stored in a small
table, which shows which defects matter and allows scoring with a single column expression.
"""

from datetime import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    exp,
    length,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.functions.hosts import dns_validation_error
from rosterflow.functions.statuses import is_success
from rosterflow.functions.text import PLACEHOLDERS, full_match, null_if_empty
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import union_all
from rosterflow.operators.sync.audits import QUEUE_WIDTHS
from rosterflow.storage.scratch import materialize

REJECTED_STATUS = 400
INTERCEPT = "intercept"

_FIELDS = ("first_name", "last_name", "organization", "job_title", "email", "phone")
# Text defect patterns in priority order. Only the first match is reported.
_DEFECT_PATTERNS = {
    "control": r"\p{Cntrl}",
    "markup": "[<>]",
    "padded": r"\A | \z",
    "non_ascii": r"\P{ASCII}",
}
_DEFECTS = ("missing", "blank", "too_long", *_DEFECT_PATTERNS)
_COMBINED_FEATURES = (
    "name:missing",
    "name:blank",
    "email:undeliverable",
    "email:malformed",
    "phone:short",
)
FEATURES = (
    *(f"{field}:{defect}" for field in _FIELDS for defect in _DEFECTS),
    *_COMBINED_FEATURES,
)


def _first_defect(field: str) -> Column:
    value = col(field)
    defect = (
        when(value.isNull(), f"{field}:missing")
        .when(trim(value).isin(*PLACEHOLDERS), f"{field}:blank")
        .when(length(value) > QUEUE_WIDTHS[field], f"{field}:too_long")
    )
    for name, pattern in _DEFECT_PATTERNS.items():
        defect = defect.when(value.rlike(pattern), f"{field}:{name}")
    return defect


def snapshot_features() -> Column:
    """Return an array of the ``FEATURES`` present in a snapshot. No feature depends on an id column."""
    name = trim(concat_ws("", "first_name", "last_name"))
    email = null_if_empty(trim("email"))
    is_malformed = ~full_match(email, r"[^@\s]+@[^@\s]+")
    conditions = (
        coalesce("first_name", "last_name").isNull(),
        full_match(name, "0*"),
        is_malformed
        | dns_validation_error(substring_index(email, "@", -1)).isNotNull(),
        is_malformed,
        length(regexp_replace("phone", "[^0-9]+", "")) < 7,
    )
    combined_features = [
        when(condition, feature)
        for feature, condition in zip(_COMBINED_FEATURES, conditions, strict=True)
    ]
    return array_compact(array(*map(_first_defect, _FIELDS), *combined_features))


def rejection_labels(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``(queue_id, is_rejected)`` labels for rows accepted or rejected as invalid before ``cutoff``."""
    is_rejection = col("status") == REJECTED_STATUS
    accepted_or_rejected = responses.filter(
        (col("received_at") < timestamp_literal(cutoff)) & (is_rejection | is_success())
    )
    return accepted_or_rejected.groupBy("queue_id").agg(
        bool_or(is_rejection).alias("is_rejected")
    )


def train_rejection_model(
    examples: DataFrame, regularization: float = 1.0
) -> DataFrame:
    """Fit the model to snapshots labeled ``is_rejected`` and return ``(trait, weight)`` rows, including the intercept.

    Identical examples are aggregated first, so training iterates over distinct feature sets rather than queue rows.
    ``regularization`` is an L2 penalty on the summed loss, so its effect decreases as the training set grows.
    """
    spark = examples.sparkSession
    example_counts = examples.groupBy(
        snapshot_features().alias("traits"), "is_rejected"
    ).count()
    # Add one featureless example per class to keep the weights finite when one or both classes are missing.
    pseudo_counts = spark.range(2).selectExpr(
        "CAST(array() AS array<string>) AS traits",
        "id = 1 AS is_rejected",
        "1L AS count",
    )
    training_data = materialize(
        union_all(example_counts, pseudo_counts).orderBy("traits", "is_rejected"),
        "patterns",
        total=F.sum("count"),
    )

    indicators = transform(
        typed_literal(FEATURES, "array<string>"),
        lambda x: array_contains("traits", x).cast("double"),
    )
    label = col("is_rejected").cast("double").alias("label")
    penalty = regularization / training_data.metrics["total"]
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-4
    )
    model = estimator.fit(
        training_data.rows.select(
            array_to_vector(indicators).alias("features"), label, "count"
        )
    )

    # Round to remove floating-point noise caused by the order in which tasks aggregate gradients.
    weights = [
        round(float(weight), 4) for weight in (model.intercept, *model.coefficients)
    ]
    return spark.createDataFrame(
        pa.table({"trait": [INTERCEPT, *FEATURES], "weight": weights})
    )


def score_rejection_risk(snapshots: DataFrame, model: DataFrame) -> DataFrame:
    """Add each snapshot's rejection probability as ``risk``. ``model`` has one row per feature."""
    weights = typed_literal(
        dict(model.select("trait", "weight").collect()), "map<string, double>"
    )
    log_odds = aggregate(
        snapshot_features(),
        weights[INTERCEPT],
        lambda acc, feature: acc + weights[feature],
    )
    return snapshots.withColumn("risk", 1 / (1 + exp(-log_odds)))
