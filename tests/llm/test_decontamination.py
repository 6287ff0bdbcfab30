import random

import pyarrow.parquet as pq
import pytest

from routebook.llm.decontamination import (
    ContainmentConfig,
    build_index,
    candidates,
    drop_contaminated,
    find_leaks,
)
from routebook.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    edited,
    plain_words_of,
    random_text,
    shingles_of,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(texts, items):
    item_shingles = [
        (item_id, shingles_of(plain_words_of(text))) for item_id, text in items
    ]
    for doc_shingles in (shingles_of(plain_words_of(text)) for text in texts):
        containments = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        yield [(item_id, score) for item_id, score in containments if score >= 0.75]


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    actual = index_by_id(benchmark_leaks(spark, sample_dir))
    for doc_id, leaks in zip(
        sample_texts, brute_force_overlaps(sample_texts.values(), items)
    ):
        max_score = max((score for _, score in leaks), default=0)
        item_ids = ",".join(str(item_id) for item_id, _ in leaks)
        assert tuple(actual[doc_id]) == (
            doc_id,
            bool(leaks),
            len(leaks),
            max_score,
            item_ids,
        )
    assert any(row.contaminated for row in actual.values())


@pytest.mark.parametrize(
    "method", [ContainmentConfig(), ContainmentConfig(index_bytes=30_000)]
)
def test_detects_items_of_any_length_at_any_position(spark, documents, method):
    rng = random.Random(0)
    items = [
        (item_id, random_text(item_id, size))
        for item_id, size in enumerate([5, 6, 12, 13, 20, 21, 60, 300] * 6)
    ]
    texts = [f"{random_text(-1, 150_000)} {items[2][1].upper().replace(' ', '!! ')}"]
    for item_id, item in items * 4:
        leaked_text = edited(
            item, rng.random(), rng.randrange(len(item.split()) // 12 + 1)
        )
        padding = [random_text(rng.random(), rng.choice([0, 3, 900])) for _ in range(2)]
        texts.append(f" {leaked_text} ".join(padding))
    actual = index_by_id(
        find_leaks(documents(texts), spark.createDataFrame(items, ITEMS_SCHEMA), method)
    )
    expected = list(brute_force_overlaps(texts, items))
    assert [
        list(map(tuple, actual[doc_id].leaks)) for doc_id in range(len(texts))
    ] == expected
    assert 100 < sum(map(bool, expected)) < len(texts)


def test_unrelated_texts_produce_no_candidates():
    index = build_index(
        [random_text(n, 10 + n).encode() for n in range(100)], ContainmentConfig()
    )
    assert [partition.level for partition in index] == [0, 1, 2, 3, 4]
    assert (
        candidates(
            [random_text(n, 500).encode() for n in range(200, 300)],
            index,
            ContainmentConfig(),
        )
        == []
    )


def test_edge_case_rows(spark, documents):
    item = random_text(1, 20)
    null_id_item = random_text(2, 20)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, "..."),
        (4, "two words"),
    ]
    items = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "two words and more"),
        (21, "clean"),
        (21, "clean"),
    ]
    contaminated_rows = [
        (21, item),
        (None, null_id_item),
        (22, "Two, words!"),
        (22, "Two, words!"),
    ]
    docs = with_conflicting_columns(documents(clean_rows + contaminated_rows))
    actual = [
        (row.doc_id, *row.leaks)
        for row in find_leaks(docs, items).collect()
        if row.leaks
    ]
    assert sorted(actual, key=str) == [
        (21, (1, 1)),
        (22, (4, 1)),
        (22, (4, 1)),
        (None, (None, 1)),
    ]
    clean_df = drop_contaminated(docs, items)
    assert (
        clean_df.columns == docs.columns
        and sorted(row[:2] for row in clean_df.collect()) == clean_rows
    )


def test_empty_input(spark, documents):
    assert find_leaks(
        documents(["a"]), spark.createDataFrame([], ITEMS_SCHEMA)
    ).collect() == [(0, [])]
    assert (
        find_leaks(
            documents([]), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
