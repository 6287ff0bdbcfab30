import random
from itertools import combinations

import numpy as np
import pytest

from routebook.llm.minhash_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    near_duplicate_documents,
)
from routebook.llm.queries import minhash_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    edited,
    random_text,
    shingles_of,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)


def brute_force_duplicates(texts):
    shingles = {doc_id: shingles_of(words_of(text)) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = reference_connected_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def as_tuples(df):
    return {doc_id: tuple(row) for doc_id, row in index_by_id(df).items()}


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert as_tuples(minhash_duplicates(spark, sample_dir)) == brute_force_duplicates(
        sample_texts
    )


@pytest.mark.parametrize(
    "method", [MinMaxHash(), MinMaxHash(block_documents=12, crowded_bucket=4)]
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(documents, method):
    dense_base = random_text(1, 200)
    sparse_base = random_text(2, 150)
    passage = random_text(3, 70)
    texts = [edited(dense_base, n, 1) for n in range(150)] + [dense_base.upper()] * 60
    texts += [edited(sparse_base, n, 2 + n % 3) for n in range(80)]
    texts += [f"{passage} {random_text(100 + n, n)}" for n in range(80)]
    texts.append(random_text(4, 120))
    for step in range(25):
        texts.append(edited(texts[-1], step, 3))
    random.Random(0).shuffle(texts)
    actual = near_duplicate_documents(documents(texts), method)
    assert as_tuples(actual) == brute_force_duplicates(dict(enumerate(texts)))


def test_edge_case_texts_long_texts_and_threshold_boundary(documents):
    words = random_text(5, 44).split()
    long_text = random_text(6, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b",
        "a b c",
        "a b c d e",
        "a b c d",
    ]
    texts += [" ".join(words), " ".join(words[:34]), " ".join(words[11:])]
    texts += [
        long_text,
        edited(long_text, 0, 50),
        long_text[:400_000] + random_text(7, 80_000),
    ]
    actual = as_tuples(
        near_duplicate_documents(with_conflicting_columns(documents(texts)))
    )
    assert actual == brute_force_duplicates(dict(enumerate(texts)))
    assert [actual[doc_id][3] for doc_id in range(len(texts) - 6, len(texts))] == [
        True,
        False,
        True,
    ] * 2


def test_keeps_one_row_per_cluster_and_preserves_columns(documents):
    text = random_text(8, 100)
    other_text = random_text(9, 100)
    rows = [
        (1, text),
        (1, text),
        (2, edited(text, 0, 1)),
        (3, other_text),
        (3, "short"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(documents([*rows, (4, None), (5, None)]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = sorted(row[:2] for row in deduped_df.collect())
    assert actual == [(1, text), (3, other_text), (4, None), (5, None)]


def test_empty_input(documents):
    assert near_duplicate_documents(documents([])).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    elements = np.random.default_rng(0).integers(2**63, size=(400, 80), dtype=np.uint64)
    packed_sets = np.hstack([elements[:, :70], elements[:, 10:]]).ravel()
    signatures = MinMaxHash().signatures(packed_sets, 70 * np.arange(801))
    min_matches, max_matches = np.split(signatures[:, ::2] == signatures[:, 1::2], 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.75, 0.75), abs=0.01
    )
    assert (
        np.vstack([min_matches, max_matches]).mean(axis=0).var()
        < 1.2 * 0.75 * 0.25 / 240
    )
