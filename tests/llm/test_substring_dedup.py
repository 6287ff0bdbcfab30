import os.path
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routebook.llm.arrays import sizes_to_offsets
from routebook.llm.bwt import (
    build_bounded_lcp_array,
    find_repeated_spans,
    build_suffix_array,
)
from routebook.llm.queries import repeated_strings
from routebook.llm.substring_dedup import remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    edited,
    random_text,
    sha256,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts, min_length):
    """Yield the removed spans and the remaining bytes of each text."""
    windows = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(texts, windows):
        duplicate_mask = bytearray(len(text))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(docs, texts, min_length, **settings):
    actual = index_by_id(remove_repeated_strings(docs, min_length, **settings))
    encoded = [(text or "").encode() for text in texts]
    for doc_id, expected in enumerate(brute_force_substring_dedup(encoded, min_length)):
        assert (
            list(map(tuple, actual[doc_id].removed)),
            actual[doc_id].kept,
        ) == expected
        assert actual[doc_id].n_bytes == len(encoded[doc_id])


@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_builds_lcp_array_from_bwt(symbols, limit):
    text = np.array([*symbols, 0], np.uint16)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [text[start : start + limit].tolist() for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_bounded_lcp_array(text[suffix_array - 1], limit).tolist() == expected


@given(
    st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=6), st.integers(1, 9)
)
def test_finds_repeated_spans_within_shard(texts, length):
    texts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    actual = {
        (doc_id, pos)
        for doc_id, start, end in zip(*find_repeated_spans(data, offsets, length))
        for pos in range(start, end)
    }
    expected = enumerate(brute_force_substring_dedup(texts, length))
    assert actual == {
        (doc_id, pos)
        for doc_id, (spans, _) in expected
        for span in spans
        for pos in range(*span)
    }


def test_shard_too_large_for_packed_sort_keys():
    data = np.random.default_rng(0).integers(256, size=2**21 + 9, dtype=np.uint8)
    data[-300:] = data[1000:1300]
    _, starts, ends = find_repeated_spans(data, sizes_to_offsets([len(data)]), 16)
    assert list(zip(starts, ends)) == [(1000, 1300), (len(data) - 300, len(data))]


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    texts = [text.encode() for text in sample_texts.values()]
    actual = index_by_id(repeated_strings(spark, sample_dir))
    for doc_id, text, (spans, remaining) in zip(
        sample_texts, texts, brute_force_substring_dedup(texts, 200)
    ):
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining),
        )


@pytest.mark.parametrize("settings", [{}, {"shard_bytes": 3000, "crowded_bytes": 900}])
def test_boundaries_overlaps_shared_passages_and_long_texts(documents, settings):
    passage = random_text(1, 60)
    long_text = random_text(2, 40_000)
    intra_doc_repeat = random_text(3, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "cd" * 5000,
        "é" * 150,
        f"{intra_doc_repeat}#{intra_doc_repeat}",
    ]
    texts += [
        f"{delimiter}{random_text(n, 60)[:n]}{delimiter}"
        for n in (199, 200)
        for delimiter in "<>"
    ]
    texts += [random_text(4, 60)[:150], random_text(4, 60)[150:300], random_text(4, 60)]
    texts += [
        f"{random_text(10 + n, n)} {passage} {random_text(90 + n, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        long_text,
        edited(long_text, 0, 900),
        *[random_text(5, 80)] * 30,
        *["short copy"] * 2,
    ]
    assert_matches_reference(
        with_conflicting_columns(documents(texts)), texts, 200, **settings
    )


@pytest.mark.parametrize("length", [1, 14])
def test_binary_alphabet_texts(documents, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)] + ["z"]
    assert_matches_reference(
        documents(texts), texts, length, shard_bytes=500, crowded_bytes=400
    )


def test_null_and_duplicate_ids(documents):
    duplicate_text, unique_a, unique_b = (random_text(n, 50) for n in range(3))
    docs = documents(
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (1, unique_a),
            (None, unique_b),
            (None, f"{duplicate_text}!"),
        ]
    )
    actual = [
        (row.doc_id, row.kept.decode())
        for row in remove_repeated_strings(docs).collect()
    ]
    assert Counter(actual) == Counter(
        [(1, ""), (1, ""), (1, unique_a), (None, unique_b), (None, "!")]
    )


def test_empty_input(documents):
    assert remove_repeated_strings(documents([])).collect() == []
