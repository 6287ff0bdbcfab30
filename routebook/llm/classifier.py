"""Logistic regression document classifier using surface statistics and informative terms.

A term is a word or a stem. A stem's feature value grows with the number of distinct words in the
text that start with it: a single word may be noise, but several related words indicate a topic.

The model is trained on a bounded sample of labelled documents. Term counting and feature selection
run in Spark, so training sees a fixed number of features per sampled row. Training runs on an
executor, and only the fitted model is collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from routebook.llm.arrays import (
    sizes_to_offsets,
    segment_unique,
    offsets_to_segment_ids,
    lookup_sorted,
    run_start_mask,
    segment_sums,
    to_list_array,
)
from routebook.llm.batches import map_texts, slice_batches
from routebook.llm.staging import staged
from routebook.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    shingles,
    split_words,
)

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    b"!?",
    string.punctuation.encode().translate(None, b".,!?"),
    bytes(range(128, 256)),
)
_STEM_BYTES = (4, 6)
# These bits of a term's hash are replaced with those of its source word's hash, so a single sort
# can count the distinct words per term.
_WORD_MASK = np.uint64(2**16 - 1)
# Minimum G statistic for selecting a term, equivalent to a p-value of about 1e-6.
_G_TEST_THRESHOLD = 24.0
_TERM_BATCH_SIZE = 2**19
_ROW_BATCH_SIZE = 1024
_L2_PENALTY = 0.1
_NEWTON_STEPS = 40


class TermFeatures(NamedTuple):
    """Distinct terms per text. A term's strength is 1 + log(number of distinct matching words)."""

    hashes: np.ndarray
    strengths: np.ndarray
    bounds: np.ndarray


class Classifier(NamedTuple):
    """Model weights for the surface statistics and the sorted ``terms``.

    ``bias`` excludes the log-odds of ``base_rate``, the sample's positive rate, so the score is a
    log-likelihood ratio that can be added to any prior log-odds.
    """

    base_rate: float
    bias: float
    surface_weights: np.ndarray
    terms: np.ndarray
    term_weights: np.ndarray

    def evidence(self, surface: np.ndarray, terms: TermFeatures) -> np.ndarray:
        """Return the label's log-likelihood ratio per text, given the output of ``features``."""
        weights = np.append(self.term_weights, 0.0)[
            lookup_sorted(self.terms, terms.hashes)
        ]
        term_scores = segment_sums(weights * terms.strengths, terms.bounds)
        return self.bias + surface @ self.surface_weights + term_scores


def features(texts: Sequence[bytes]) -> tuple[np.ndarray, TermFeatures]:
    """Extract the surface feature matrix (one row per text) and the term features."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    return _extract_surface_features(texts, words), _extract_term_features(words)


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    sample_rows: int,
    max_terms: int,
) -> list[Classifier]:
    """Fit one classifier per 0/1 column in ``label_cols``, using at most ``sample_rows`` rows.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    label_aggs = [(F.max(name).cast("double") > 0).alias(name) for name in label_cols]
    labels_by_id = (
        labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*label_aggs)
    )
    matched_labels = labels_by_id.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = staged(
        matched_labels.orderBy(xxhash64("doc_id")).limit(sample_rows)
    )

    def extract_features(texts: Sequence[bytes]) -> list[pa.Array]:
        surface, (hashes, strengths, offsets) = features(texts)
        return [
            _matrix_to_lists(surface),
            to_list_array(hashes, offsets),
            to_list_array(strengths, offsets),
        ]

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = "surface array<double>, terms array<long>, strengths array<float>"
    sample = staged(map_texts(labelled_docs, extract_features, schema, label_cols))
    return [
        _fit(
            sample.withColumn("label", col(name)).dropna(subset="label"),
            sample_rows,
            max_terms,
        )
        for name in label_cols
    ]


def _extract_surface_features(
    texts: Sequence[bytes], words: TokenizedTexts
) -> np.ndarray:
    """Compute byte class ratios, word and shingle repetition ratios, and word and text lengths."""
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]
    for hashes, offsets in ((words.hashes, words.bounds), shingles(words)):
        ratios.append(
            (np.diff(offsets) - np.diff(segment_unique(hashes, offsets)[1])) / n_words
        )
    is_run_start = run_start_mask(words.hashes) | run_start_mask(
        offsets_to_segment_ids(words.bounds)
    )
    for mask in (~is_run_start, words.lengths <= 3, words.lengths > 20):
        ratios.append(segment_sums(mask, words.bounds) / n_words)
    mean_word_length = segment_sums(words.lengths, words.bounds) / n_words
    return np.column_stack(
        [*ratios, *np.sqrt(ratios), np.log1p(mean_word_length), np.log(n_words)]
    )


def _extract_term_features(words: TokenizedTexts) -> TermFeatures:
    stems = (
        np.where(words.lengths >= n, words.stems(n), words.hashes) for n in _STEM_BYTES
    )
    packed_keys = np.column_stack([words.hashes, *stems]) & ~_WORD_MASK
    packed_keys |= words.hashes[:, None] & _WORD_MASK
    unique_keys, offsets = segment_unique(
        packed_keys.ravel(), packed_keys.shape[1] * words.bounds
    )
    hashes = (unique_keys & ~_WORD_MASK).view(np.int64)
    is_run_start = run_start_mask(hashes) | run_start_mask(
        offsets_to_segment_ids(offsets)
    )
    n_words = np.diff(np.flatnonzero(is_run_start), append=len(hashes)).astype(
        np.float32
    )
    return TermFeatures(
        hashes[is_run_start],
        1 + np.log(n_words),
        sizes_to_offsets(segment_sums(is_run_start, offsets)),
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _select_informative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with the label, using the G-test."""
    n_total, n_positive = sample.agg(count("*"), count_if("label")).first()

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "terms", _TERM_BATCH_SIZE):
            labels = (
                batch["label"]
                .take(batch["terms"].value_parent_indices())
                .cast(pa.int64())
            )
            occurrences = pa.table({"term": batch["terms"].flatten(), "label": labels})
            counts = occurrences.group_by("term", use_threads=False).aggregate(
                [("label", "count"), ("label", "sum")]
            )
            yield from counts.to_batches()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        """Return the Bernoulli log-likelihood at the observed rate, ``successes / trials``."""
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    partial_counts = sample.select("label", "terms").mapInArrow(
        count_terms, "term long, label_count long, label_sum long"
    )
    doc_freq = F.sum("label_count")
    positive_freq = F.sum("label_sum")
    split_loglik = log_likelihood(positive_freq, doc_freq) + log_likelihood(
        n_positive - positive_freq, n_total - doc_freq
    )
    g_statistic = 2 * (
        split_loglik - log_likelihood(lit(n_positive), lit(max(n_total, 1)))
    )
    significant_terms = (
        partial_counts.groupBy("term")
        .agg(g_statistic.alias("g"))
        .filter(col("g") >= _G_TEST_THRESHOLD)
    )
    top_terms = significant_terms.orderBy(desc("g"), "term").limit(max_terms).collect()
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _vectorize_terms(sample: DataFrame, terms: np.ndarray) -> DataFrame:
    """Convert each row's strengths to a dense vector over ``terms``, with 0 for absent terms."""

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "terms", _TERM_BATCH_SIZE):
            columns = lookup_sorted(terms, batch["terms"].flatten().to_numpy())
            matched = np.flatnonzero(columns >= 0)
            rows = batch["terms"].value_parent_indices().to_numpy()[matched]
            matrix = np.zeros((len(batch), len(terms)), np.float32)
            matrix[rows, columns[matched]] = (
                batch["strengths"].flatten().to_numpy()[matched]
            )
            yield batch.select(["label", "surface"]).append_column(
                "strengths", _matrix_to_lists(matrix)
            )

    return sample.select("label", "surface", "terms", "strengths").mapInArrow(
        vectorize_batches,
        "label boolean, surface array<double>, strengths array<float>",
    )


def _fit(sample: DataFrame, sample_rows: int, max_terms: int) -> Classifier:
    terms = _select_informative_terms(sample, max_terms)

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            model = _fit_rows(pa.Table.from_batches(non_empty_batches), terms)
            yield pa.RecordBatch.from_pylist([model._asdict()])

    training_data = _vectorize_terms(sample, terms).limit(sample_rows).coalesce(1)
    schema = (
        "base_rate double, bias double, surface_weights array<double>, terms array<long>, "
        "term_weights array<double>"
    )
    model_rows = training_data.mapInArrow(fit_partition, schema).collect()
    if not model_rows:
        return _prior_only_classifier(0.5, terms)
    base_rate, bias, *arrays = model_rows[0]
    surface_weights, _, term_weights = map(np.array, arrays)
    return Classifier(base_rate, bias, surface_weights, terms, term_weights)


def _prior_only_classifier(base_rate: float, terms: np.ndarray) -> Classifier:
    surface_weights = np.zeros(features([b""])[0].shape[1])
    return Classifier(base_rate, 0.0, surface_weights, terms, np.zeros(len(terms)))


def _fit_rows(rows: pa.Table, terms: np.ndarray) -> Classifier:
    labels = rows["label"].to_numpy().astype(float)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        return _prior_only_classifier(base_rate, terms)

    surface = _lists_to_matrix(rows["surface"])
    strengths = _lists_to_matrix(rows["strengths"])
    mean = surface.mean(axis=0)
    scale = surface.std(axis=0) + 0.05
    intercept = np.ones((len(labels), 1))
    design_matrix = np.hstack(
        [intercept, (surface - mean) / scale, strengths], dtype=np.float32
    )

    [bias], weights, term_weights = np.split(
        _fit_ridge_logistic(design_matrix, labels), [1, 1 + len(mean)]
    )
    bias -= weights @ (mean / scale) + np.log(base_rate / (1 - base_rate))
    return Classifier(base_rate, bias, weights / scale, terms, term_weights)


def _fit_ridge_logistic(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = (design_matrix @ weights.astype(np.float32)).astype(float)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    split_indices = np.arange(_ROW_BATCH_SIZE, len(design_matrix), _ROW_BATCH_SIZE)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights.astype(np.float32) / 2)) / 2
        gradient = (probs - labels).astype(
            np.float32
        ) @ design_matrix + _L2_PENALTY * weights
        variances = np.split((probs * (1 - probs))[:, None], split_indices)
        hessian = sum(
            batch.T @ (batch * v)
            for batch, v in zip(np.split(design_matrix, split_indices), variances)
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while np.abs(step).max() > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-3:
            break
    return weights
