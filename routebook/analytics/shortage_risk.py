"""Predict the probability that an order line is delivered short, based on past deliveries.

The model is a logistic regression on the line's quantity, price and weekday, plus target encodings
of its center, route, retailer and product. The encodings stay in DataFrames and are joined in,
so the job is not limited by the cardinality of routes, retailers or products.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, when

from routebook.dates import RunDates
from routebook.functions.clock import timestamp_ntz_literal
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import enrich, optional
from routebook.scratch import materialized, materialize_with_metrics
from routebook.sources import Sources

NUM_FOLDS = 4

# Log-scale features are quantized to this many steps per unit.
GRID_STEPS = 4

# Smoothing strength: the line count at which a key's observed rate and its prior weigh equally.
PRIOR_WEIGHT = 40

# Maps each target-encoded key to the parent whose rate serves as its prior when data is sparse.
TARGET_ENCODING_PARENTS = {
    "sales_center_id": "overall",
    "route_id": "sales_center_id",
    "retailer_id": "route_id",
    "product_id": "overall",
}

# Model features: log quantity, price bucket, and the log odds ratio of each target encoding
# relative to its parent.
_FEATURE_EXPRS = {
    "size_level": "ln(ordered_qty)",
    "price_level": "rint(log1p(greatest(unit_price, 0)))",
    **{
        f"{key}_level": f"ln((1 / {parent_key}_rate - 1) / (1 / {key}_rate - 1))"
        for key, parent_key in TARGET_ENCODING_PARENTS.items()
    },
}


def score_last_week(src: Sources, run: RunDates) -> DataFrame:
    """Score lines from seven days before the run onward, training on all earlier lines."""
    return score_lines(src, learn_before=run.days_ago(7))


def score_lines(src: Sources, learn_before: date) -> DataFrame:
    """Return delivery lines from ``learn_before`` onward with their outcome and predicted ``risk``."""
    lines, metrics = materialize_with_metrics(
        _get_delivery_lines(src, learn_before),
        known=count("label"),
        short=count_if(col("label") == 1),
    )
    overall_rate = (metrics["short"] + 0.5) / (metrics["known"] + 1)
    risk = lit(overall_rate)
    if 0 < metrics["short"] < metrics["known"]:
        lines = materialized(_with_features(lines, overall_rate))
        risk = _fit(lines.filter("label IS NOT NULL"))
    return lines.filter("label IS NULL").select(
        "instance", "line_id", "was_short", risk.alias("risk")
    )


def _get_delivery_lines(src: Sources, learn_before: date) -> DataFrame:
    """Return delivery lines. Only training rows get ``label`` and ``fold``, to prevent leakage."""
    headers = src.headers("DELIVERY").filter("doc_date IS NOT NULL")
    deliveries = headers.select(
        "instance",
        "header_id",
        "sales_center_id",
        "route_id",
        "retailer_id",
        "doc_date",
    )
    valid_lines = src.lines_of(headers).filter(
        "ordered_qty > 0 AND missing_qty IS NOT NULL"
    )
    lines = enrich(
        deliveries.distinct(),
        lines_lookup(
            valid_lines,
            "line_id",
            "product_id",
            "double(ordered_qty) AS ordered_qty",
            "double(unit_price) AS unit_price",
            "missing_qty > 0 AS was_short",
        ),
    ).distinct()
    is_training = col("doc_date") < timestamp_ntz_literal(learn_before)
    return lines.withColumns(
        {
            "label": when(is_training, col("was_short").cast("int")),
            "fold": when(
                is_training, pmod(F.hash("instance", "header_id"), lit(NUM_FOLDS))
            ),
        }
    )


def _with_features(lines: DataFrame, overall_rate: float) -> DataFrame:
    """Compute and quantize ``_FEATURE_EXPRS`` so identical rows can be grouped for training."""
    train_df = lines.filter("label IS NOT NULL")
    df = lines.withColumn("overall_rate", lit(overall_rate))
    for key, parent_key in TARGET_ENCODING_PARENTS.items():
        df = _with_target_encoding(df, train_df, key, parent_key)
    quantized_exprs = (
        f"int(rint(({expr}) * {GRID_STEPS})) AS {name}"
        for name, expr in _FEATURE_EXPRS.items()
    )
    return df.selectExpr(
        "instance",
        "line_id",
        "was_short",
        "label",
        *quantized_exprs,
        "weekday(doc_date) AS weekday",
    )


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, parent_key: str
) -> DataFrame:
    """Add ``<key>_rate``, the key's training shortage rate smoothed toward its parent's rate.

    Rates are computed out of fold to prevent target leakage. Including a row's own label would
    make the encoding look more predictive than it is on unseen data.
    """

    def count_out_of_fold(condition: str) -> Column:
        # The last count includes all folds and is used for the rows being scored.
        return array(
            *(
                F.expr(f"count_if({condition} AND fold <> {fold})")
                for fold in range(NUM_FOLDS + 1)
            )
        )

    fold_counts = aggregate_by_key(
        train_df,
        ["instance", key],
        lines=count_out_of_fold("true"),
        short=count_out_of_fold("label = 1"),
    )
    fold_index = f"nvl(fold, {NUM_FOLDS})"
    smoothed_rate = F.expr(
        f"(nvl(short[{fold_index}], 0) + {PRIOR_WEIGHT} * {parent_key}_rate)"
        f" / (nvl(lines[{fold_index}], 0) + {PRIOR_WEIGHT})"
    )
    df = enrich(df, optional(fold_counts, key, "lines", "short"))
    return df.withColumn(f"{key}_rate", smoothed_rate).drop("lines", "short")


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return a probability expression over the ``_with_features`` columns."""
    features = [
        *(f"{name} / {GRID_STEPS}" for name in _FEATURE_EXPRS),
        *(f"double(weekday = {day})" for day in range(7)),
    ]
    weighted_df = train_df.groupBy(*_FEATURE_EXPRS, "weekday", "label").agg(
        count("*").alias("weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=30, tol=1e-5
    )
    feature_vector = array_to_vector(array(*map(F.expr, features)))
    model = estimator.fit(weighted_df.withColumn("features", feature_vector))
    # Round off floating-point noise from gradient aggregation order so reruns match exactly.
    terms = [
        f"{feature} * {coef:.5f}D"
        for feature, coef in zip(features, model.coefficients, strict=True)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.5f}D + {' + '.join(terms)})))")
