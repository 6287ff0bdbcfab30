import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from routebook.llm.arrays import sizes_to_offsets
from routebook.llm.hmm import HiddenMarkovModel
from routebook.llm.language_model import LanguageModelConfig, score_documents
from routebook.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    random_text,
    with_conflicting_columns,
    words_of,
)

SEQUENCES = [[0, 3, 1, 1, 2], [2], [3, 3, 0]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), sizes_to_offsets(
    list(map(len, SEQUENCES))
)


def random_model():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        np.vstack([rng.dirichlet([1] * 3, 4), rng.dirichlet([1] * 4, 3).T])
    )


def enumerate_state_paths(model, symbols):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(model.transition[step] for step in pairwise(path))
        yield path, model.start[path[0]] * transition_prob * model.emission[
            symbols, path
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    model = random_model()
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(model, s)))
        for s in SEQUENCES
    ]
    assert model.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force():
    model = random_model()
    expected = HiddenMarkovModel(np.zeros((8, 3)))
    for symbols in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(model, symbols))
        for path, p in enumerate_state_paths(model, symbols):
            expected.start[path[0]] += p / likelihood
            np.add.at(expected.emission, (symbols, path), p / likelihood)
            for step in pairwise(path):
                expected.transition[step] += p / likelihood
    assert model.expected_counts(*PACKED_SEQUENCES).table == pytest.approx(
        expected.table, rel=1e-4
    )


def test_training_counts_every_symbol_of_a_long_sequence():
    symbols = np.random.default_rng(1).integers(4, size=5000)
    counts = random_model().expected_counts(symbols, sizes_to_offsets([5000]))
    assert counts.emission.sum(axis=1) == pytest.approx(np.bincount(symbols), rel=1e-4)
    assert counts.start.sum() == pytest.approx(1, rel=1e-4)


def assert_base_is_exact(actual, rows, is_held_out):
    tokenized_docs = [[*words_of(text), None] for _, text in rows]
    counts = Counter(
        t
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        + (math.fsum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),)
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    pairs = zip(
        sorted((r[:6] for r in actual), key=str), sorted(expected, key=str), strict=True
    )
    for actual_row, expected_row in pairs:
        assert actual_row == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-10, abs=1e-10),
        )


def test_sample_unigram_scores_are_exact_and_hmm_lowers_perplexity(
    spark, sample_dir, sample_texts
):
    actual = language_model_scores(spark, sample_dir).collect()
    rows = list(sample_texts.items())
    assert_base_is_exact(
        actual, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert 10**gain > 1.3


def test_edge_case_rows_and_non_broadcast_token_counts(documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "x y"),
        (21, random_text(1, 30_000)),
        (22, random_text(2, 3000)),
    ]
    rows += [(23, "x X x z")] * 2
    docs = with_conflicting_columns(documents(rows))
    config = LanguageModelConfig(3, 1, 8, 20)
    actual = score_documents(docs, col("doc_id") % 2 == 0, config).collect()
    assert_base_is_exact(actual, rows, lambda doc_id: doc_id is None or doc_id % 2 == 0)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_single_state_single_symbol_hmm_matches_unigram_model(documents):
    docs = documents([random_text(n % 7, 200) for n in range(20)])
    config = LanguageModelConfig(1, 1, 1, 50)
    for row in score_documents(docs, col("doc_id") > 4, config).collect():
        assert row.score == pytest.approx(row.base_score)


def test_hmm_learns_word_cooccurrence(documents):
    texts = ["a b c " * 30, "x y z " * 30] * 60 + [
        "a b c a b c x y z x y z",
        "a x b y c z " * 2,
    ]
    actual = index_by_id(
        score_documents(documents(texts), col("doc_id") >= 120, LanguageModelConfig(2))
    )
    assert actual[120].base_score == pytest.approx(actual[121].base_score)
    assert actual[120].score > actual[121].score


def test_empty_training_set_and_empty_input(documents):
    config = LanguageModelConfig(passes=1)
    [row] = score_documents(documents(["a b"]), lit(True), config).collect()
    assert row[2:7] == pytest.approx((3, 0, 0, 0, 0))
    assert score_documents(documents([]), lit(False), config).collect() == []
