"""The junk, the insult and the site names in this file are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from routebook.llm.classifier import fit_classifiers
from routebook.llm.quality import (
    QualityModel,
    classify_quality,
    drop_low_quality,
    add_site_posteriors,
)
from routebook.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def with_sites(docs):
    null_string = lit(None).cast("string")
    return docs.withColumns(
        {"source": when(col("doc_id") % 3 == 0, "a"), "lang": null_string}
    )


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = index_by_id(classify_quality(docs, labels.filter("doc_id % 4 > 0")))
    held_out = labels.filter("doc_id % 4 = 0").collect()

    def accuracy(is_correct):
        return sum(
            is_correct(predictions[label.doc_id], label) for label in held_out
        ) / len(held_out)

    assert accuracy(lambda row, label: round(row.quality) == label.quality) >= 0.98
    assert accuracy(lambda row, label: round(row.toxicity) == label.toxic) >= 0.95
    assert all(
        predictions[label.doc_id].kept
        for label in held_out
        if label.quality and not label.toxic
    )


def test_sparse_sites_shrink_towards_parent_prior(spark):
    sites = [
        ("good", "a", 200, 0),
        ("spam", "a", 0, 200),
        ("new", "a", 0, 1),
        ("alone", "a", 0, 0),
    ]
    sites += [
        ("mixed", "news", 100, 0),
        ("mixed", "ads", 0, 100),
        ("spam", "new", 0, 0),
    ]
    rows = [
        (host, path, evidence)
        for host, path, num_good, num_bad in sites
        for evidence in [8.0] * num_good + [-8.0] * num_bad + [0.0]
    ]
    evidence_df = spark.createDataFrame(
        rows, "host string, path string, quality_evidence double"
    )
    neutral_rows = (
        add_site_posteriors(evidence_df, {"quality": 0.5})
        .filter("quality_evidence = 0")
        .collect()
    )
    posteriors = {(row.host, row.path): row.quality for row in neutral_rows}
    assert (
        posteriors["spam", "a"]
        < 0.02
        < 0.2
        < posteriors["new", "a"]
        < posteriors["alone", "a"]
    )
    assert posteriors["alone", "a"] == pytest.approx(0.5, abs=0.01)
    assert posteriors["spam", "new"] < 0.05 and posteriors["mixed", "ads"] < 0.05
    assert posteriors["good", "a"] > 0.95 and posteriors["mixed", "news"] > 0.95


def test_identically_distributed_sites_get_global_prior(spark):
    rng = random.Random(0)
    rows = [(n % 50, 0, rng.choice([8.0, 8.0, 8.0, -8.0])) for n in range(2000)]
    evidence_df = spark.createDataFrame(
        rows, "host int, path int, quality_evidence double"
    )
    priors = [
        row.quality_path
        for row in add_site_posteriors(evidence_df, {"quality": 0.5}).collect()
    ]
    assert 0.7 < min(priors) <= max(priors) < 0.8


def test_handles_edge_case_rows_and_scores_long_texts_without_truncation(
    spark, documents
):
    def add_noise(text):
        return text.replace(" ", "### ")

    texts = [random_text(n, 20 + n) for n in range(150)]
    texts = [
        (text, add_noise(text), f"{text} blockhead")[doc_id % 3]
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id % 3 != 1), int(doc_id % 3 == 2)) for doc_id in range(150)
    ]
    labels += [(0, None, None), (3, 1, 0), (None, 0, 1), (999, 0, 0)]
    long_text = random_text(-1, 20_000)
    good_rows = [
        (200, long_text),
        (None, random_text(-2, 50)),
        (201, random_text(-3, 50)),
        (201, random_text(-3, 50)),
    ]
    bad_rows = [
        (202, f"{long_text} blockhead"),
        (203, f"{long_text[:5000]} {add_noise(long_text)}"),
        (201, add_noise(long_text)),
    ]
    edge_case_rows = [(300 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents([*enumerate(texts), *good_rows, *bad_rows, *edge_case_rows])
    url = when(col("doc_id") > 9, "http://Site.test/news/1")
    docs = with_conflicting_columns(docs.withColumn("url", url))
    filtered_df = drop_low_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), QualityModel.by_url()
    )
    assert filtered_df.columns == docs.columns
    actual = [row[:2] for row in filtered_df.filter("nvl(doc_id, 0) < 300").collect()]
    assert sorted(actual, key=str) == sorted(
        [*list(enumerate(texts))[::3], *good_rows], key=str
    )


def test_distinct_words_sharing_a_stem_outweigh_one_repeated_word(spark, documents):
    def make_text(doc_id):
        suffix_pool = random_text(-doc_id - 1, 4).split()
        suffixes = suffix_pool if doc_id % 2 else suffix_pool[:1] * 4
        return " ".join(
            [
                random_text(doc_id, 200),
                *(f"grumbl{suffix}" for suffix in suffixes),
                *"a" * (doc_id % 13),
            ]
        )

    labels = spark.createDataFrame(
        [(doc_id, 1, doc_id % 2) for doc_id in range(150)], LABELS_SCHEMA
    )
    texts = [
        random_text(doc_id, 204) if doc_id % 4 == 0 else make_text(doc_id)
        for doc_id in range(200)
    ]
    predictions = index_by_id(classify_quality(with_sites(documents(texts)), labels))
    assert [doc_id for doc_id in range(150, 200) if predictions[doc_id].kept] == list(
        range(150, 200, 2)
    )


def test_training_data_is_not_collected_to_driver(spark):
    def measure_peak_bytes(num_docs):
        ids = spark.range(num_docs, numPartitions=2).toDF("doc_id")
        text = when(col("doc_id") % 2 == 0, random_text(0, 30)).otherwise(
            random_text(1, 30)
        )
        docs = ids.withColumn("text", text)
        labels = ids.selectExpr("*", "doc_id % 2 AS quality")
        tracemalloc.start()
        try:
            (classifier,) = fit_classifiers(docs, labels, ["quality"], num_docs, 64)
            assert np.count_nonzero(classifier.term_weights) == 64
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_bytes(100)
    assert measure_peak_bytes(10_000) < baseline_bytes + 2**21


def test_keeps_all_documents_when_labels_are_empty(spark, documents):
    predictions = classify_quality(
        with_sites(documents(EDGE_CASE_TEXTS)), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row[1:4] for row in predictions.collect()] == [(True, 0.5, 0.5)] * len(
        EDGE_CASE_TEXTS
    )


def test_empty_input(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0)], LABELS_SCHEMA)
    assert classify_quality(with_sites(documents([])), labels).collect() == []
