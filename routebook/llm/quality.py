"""Score document quality using hierarchical empirical Bayes.

A classifier produces log-odds evidence for each text. Scores are aggregated by path, by host and
over the corpus to estimate the rate of high-quality documents at each level. Each level is shrunk
towards its parent according to the between-group variance, so a site with few documents stays close
to the global prior. A document's posterior combines its own evidence with a leave-one-out estimate
of its path's rate. Toxicity is scored in the same way.

Only partially aggregated counts and sums per path are shuffled, so hot hosts do not cause skew.
Text is scanned but never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, log, tanh

from routebook.llm.batches import map_texts
from routebook.llm.classifier import features, fit_classifiers
from routebook.llm.staging import (
    ROW_KEY,
    broadcast_if_few_rows,
    filter_rows,
    row_key,
    staged,
)
from routebook.operators.grouping import aggregate_by_key

LABELS = ("quality", "toxic")

# Lower and upper bounds on the prior weight, as document pseudo-counts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
# Clamp rates away from 0 and 1 so that text evidence can still override the site prior.
_MIN_RATE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Quality scoring settings; ``host`` and ``path`` are SQL expressions for a document's origin.

    The classifier is fitted on at most ``sample_rows`` labelled documents and uses at most
    ``max_terms`` terms per label. Host and path statistics are computed over all documents.
    """

    host: str = "source"
    path: str = "lang"
    sample_rows: int = 20_000
    max_terms: int = 256

    @classmethod
    def by_url(cls, column: str = "url", **settings: int) -> QualityModel:
        """Create a model that groups documents by URL host and first path segment."""
        path = f"regexp_extract(try_parse_url(`{column}`, 'PATH'), '^/([^/]*)', 1)"
        return cls(f"lower(try_parse_url(`{column}`, 'HOST'))", path, **settings)


def classify_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Score each row of ``docs``, training on ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Returns ``doc_id``, ``kept``, the posteriors ``quality`` and ``toxicity``, and the components of
    ``quality``: ``text_quality`` (text only), ``host_quality`` and ``path_quality``. A document is
    kept if its quality is at least 0.5 and its toxicity is at most 0.5.

    Null text is treated as empty, and text is never truncated. A null host or path forms its own
    group. Without labels, all posteriors are 0.5 and every document is kept. Null and duplicate ids
    pass through, other columns are ignored, and empty input produces empty output.
    """
    return _compute_posteriors(docs, labels, model).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as kept, preserving all columns."""
    rejected_keys = (
        _compute_posteriors(docs, labels, model).filter("NOT kept").select(*ROW_KEY)
    )
    return filter_rows(docs, staged(rejected_keys), "left_anti")


def add_site_posteriors(df: DataFrame, base_rates: dict[str, float]) -> DataFrame:
    """Add a posterior column ``<label>`` for each label, computed from ``<label>_evidence``.

    Also adds the text-only, host and path rates as ``<label>_text``, ``<label>_host`` and
    ``<label>_path``. ``df`` must be staged and have non-null ``host`` and ``path`` grouping keys.
    """
    for label, rate in base_rates.items():
        text_log_odds = col(f"{label}_evidence") + math.log(rate / (1 - rate))
        df = df.withColumn(f"{label}_text", _sigmoid(text_log_odds))
    path_aggs = [F.sum(f"{label}_text").alias(f"path_{label}") for label in base_rates]
    path_stats = staged(
        df.groupBy("host", "path").agg(count("*").alias("path_n"), *path_aggs)
    )
    host_aggs = {f"host_{name}": F.sum(f"path_{name}") for name in ("n", *base_rates)}
    host_stats = aggregate_by_key(path_stats, ["host"], **host_aggs)
    site_stats = staged(path_stats.join(host_stats, "host"))
    joined = df.join(broadcast_if_few_rows(site_stats), ["host", "path"])

    for label in base_rates:
        corpus_rate_expr = (F.sum(f"path_{label}") + 0.5) / (F.sum("path_n") + 1)
        corpus_rate = lit(path_stats.agg(corpus_rate_expr).first()[0] or 0.5)
        host_weight = _estimate_prior_weight(host_stats, "host", label, corpus_rate)
        path_prior = _smoothed_rate("host", label, corpus_rate, host_weight)
        path_weight = _estimate_prior_weight(
            site_stats.filter("path_n < host_n"), "path", label, path_prior
        )

        text_score = col(f"{label}_text")
        host_rate = _smoothed_rate(
            "host", label, corpus_rate, host_weight, without=text_score
        )
        path_rate = _smoothed_rate(
            "path", label, host_rate, path_weight, without=text_score
        )
        posterior = _sigmoid(
            col(f"{label}_evidence") + log(path_rate / (1 - path_rate))
        )
        rate_columns = {
            f"{label}_host": host_rate,
            f"{label}_path": path_rate,
            label: posterior,
        }
        joined = joined.withColumns(rate_columns)
    return joined.drop(*site_stats.columns[2:])


def _compute_posteriors(
    docs: DataFrame, labels: DataFrame, model: QualityModel
) -> DataFrame:
    classifiers = fit_classifiers(
        docs, labels, LABELS, model.sample_rows, model.max_terms
    )

    def compute_evidence(texts: Sequence[bytes]) -> list[np.ndarray]:
        text_features = features(texts)
        return [classifier.evidence(*text_features) for classifier in classifiers]

    site_keys = [
        expr(f"xxhash64({model.host}) AS host"),
        expr(f"xxhash64({model.path}) AS path"),
    ]
    schema = ", ".join(f"{label}_evidence double" for label in LABELS)
    evidence = staged(
        map_texts(docs, compute_evidence, schema, ["doc_id", *row_key(), *site_keys])
    )
    base_rates = {
        label: classifier.base_rate for label, classifier in zip(LABELS, classifiers)
    }
    return add_site_posteriors(evidence, base_rates).selectExpr(
        "doc_id",
        *ROW_KEY,
        "quality >= 0.5 AND toxic <= 0.5 AS kept",
        "quality",
        "toxic AS toxicity",
        "quality_text AS text_quality",
        "quality_host AS host_quality",
        "quality_path AS path_quality",
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _smoothed_rate(
    level: str,
    label: str,
    prior: Column,
    prior_weight: float,
    without: Column | None = None,
) -> Column:
    """Return the posterior mean of a group's rate, optionally leaving out one document's score."""
    positives = col(f"{level}_{label}")
    size = col(f"{level}_n")
    if without is not None:
        positives, size = positives - without, size - 1
    rate = (positives + prior_weight * prior) / (size + prior_weight)
    return least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))


def _estimate_prior_weight(
    group_stats: DataFrame, level: str, label: str, prior: Column
) -> float:
    """Estimate the concentration of the beta prior using the method of moments.

    The positive count in a group of size n has variance n p (1 - p) (1 + (n - 1) r), where the
    overdispersion r is 1 / (weight + 1).
    """
    positives = col(f"{level}_{label}")
    size = col(f"{level}_n")
    excess = (positives - size * prior) ** 2 / (size * prior * (1 - prior)) - 1
    overdispersion = (
        group_stats.filter(size > 1).agg(F.sum(excess) / F.sum(size - 1)).first()[0]
        or 0.0
    )
    return max(1 / max(overdispersion, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)
