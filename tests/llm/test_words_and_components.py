import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routebook.llm import staging
from routebook.llm.batches import map_texts
from routebook.llm.components import connected_components, union_edges
from routebook.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    build_shingle_sets,
    split_words,
)
from tests.llm.support import (
    plain_words_of,
    shingles_of,
    reference_connected_components,
    words_of,
)

TEXTS = st.lists(st.text("aAbé\x00. \n", max_size=60), min_size=1, max_size=6)


@pytest.mark.parametrize(
    "folding, split",
    [(WHITESPACE_TRANSLATION, words_of), (PUNCTUATION_TRANSLATION, plain_words_of)],
)
@given(texts=TEXTS)
def test_words_map_one_to_one_to_hashes(folding, split, texts):
    actual = split_words([text.encode() for text in texts], folding)
    assert np.diff(actual.bounds).tolist() == [len(split(text)) for text in texts]
    words = [word for text in texts for word in split(text)]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@given(texts=TEXTS)
def test_shingle_intersection_sizes_match_reference(texts):
    hashes, offsets = build_shingle_sets([text.encode() for text in texts])
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [shingles_of(words_of(text)) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_map_texts_passes_whole_texts_in_bounded_batches(documents):
    def measure_batch(texts):
        return [list(map(len, texts)), [sum(map(len, texts[:-1]))] * len(texts)]

    docs_df = documents(["x" * 30] * 50 + ["y" * 5000, None])
    rows = map_texts(
        docs_df, measure_batch, "own long, before_last long", size=100
    ).collect()
    assert sorted(row.own for row in rows) == [0, *[30] * 50, 5000]
    assert max(row.before_last for row in rows) <= 100


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, node) for node in range(1000, 1500)),
        (7, 7),
        (-3, 199),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_edges_matches_reference_components(edges):
    roots = np.arange(30)
    union_edges(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)


@pytest.mark.parametrize("limit, hinted", [(10, True), (1, False)])
def test_keys_are_broadcast_only_within_row_limit(
    documents, monkeypatch, limit, hinted
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", limit)
    docs_df = documents([(1, "a"), (1, "b"), (None, None), (2, "c")])
    keys_df = staging.staged(
        documents([(1, "a"), (None, None)]).select(*staging.row_key())
    )
    unmatched_df = staging.filter_rows(docs_df, keys_df, "left_anti")
    assert (
        "broadcast" in unmatched_df._jdf.queryExecution().analyzed().toString()
    ) == hinted
    assert sorted(map(tuple, unmatched_df.collect())) == [(1, "b"), (2, "c")]
