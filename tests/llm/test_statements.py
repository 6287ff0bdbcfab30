"""Compare the corpus operators that produce exact results with brute-force reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routebook.llm import queries
from routebook.statements import load_statements
from tests.llm.support import EDGE_CASE_TEXTS, edited, random_text
from tests.support import bag, query_duckdb

STATEMENTS = load_statements("llm")


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write a synthetic corpus of edge cases, near-duplicate chains and passages at text boundaries."""
    item = random_text(1, 30)
    passage = random_text(2, 60)
    chain = [random_text(3, 100)]
    for step in range(6):
        chain.append(edited(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain[::-1],
        item.upper(),
        f"{random_text(4, 900)} {edited(item, 0, 1)}",
    ]
    texts += [
        passage,
        f"{passage} é {passage}",
        f"{random_text(5, 40)} {passage}",
        "é" * 150,
        "b" * 200,
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    vectors += [[1.0, slope] for slope in (3.0, 0.0, 0.0, 0.8, 0.4, -9.0)] + [
        [1.0, 0.0, 0.0]
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
        "benchmark": {"item_id": range(4), "text": [item, passage, "X!", None]},
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_operator_matches_reference_sql(request, spark, name, data):
    corpus_dir = request.getfixturevalue(data)
    expected = query_duckdb(corpus_dir, STATEMENTS[name])
    actual = getattr(queries, name)(spark, corpus_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert bag(actual) == bag(expected)
