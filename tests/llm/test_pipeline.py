"""The junk, the insult and the address in this file are made up for the tests."""

import pytest

from corpus_pipeline import STAGES, run
from routebook.llm.byte_bpe import BytePairCodec, decode_tokens
from routebook.llm.staging import staged
from routebook.llm.tokenizer_files import BYTE_RANKS_FILE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    random_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(**rows_by_table):
        for name, schema in SCHEMAS.items():
            df = spark.createDataFrame(rows_by_table.get(name, []), schema)
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def decoded(encoded_df):
    rows = decode_tokens(
        encoded_df, BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS_FILE))
    ).collect()
    return sorted((row.doc_id, row.decoded.decode()) for row in rows)


def test_applies_every_stage_and_keeps_clean_documents(spark, corpus):
    texts, benchmark_text = [random_text(n, 80 + n) for n in range(120)], random_text(
        -1000, 25
    )
    texts[1::3] = [text.upper().replace(" ", "!! ") for text in texts[1::3]]
    texts[2::3] = [f"blockhead {text}" for text in texts[2::3]]
    labels = [
        (doc_id, int(doc_id % 3 != 1), int(doc_id % 3 == 2)) for doc_id in range(90)
    ]
    pii_context = random_text(201, 150)
    texts += [
        texts[0],
        edited(texts[117], 0, 1),
        f"{random_text(200, 90)} {benchmark_text}",
        f"{pii_context} a@b.es",
    ]
    rows = [
        (doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = corpus(documents=rows, labels=labels, benchmark=[(1, benchmark_text)])
    clean_rows = list(enumerate(texts))[:120:3]
    assert decoded(run(spark, corpus_dir)) == [
        *clean_rows,
        (123, f"{pii_context} [EMAIL]"),
    ]


def test_edge_case_rows_and_extra_columns_pass_every_stage(spark, corpus):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    corpus_dir = corpus(documents=[*rows, *rows, (None,) * 5], benchmark=[(None, None)])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    for _, stage in STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = staged(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    encoded_df = STAGES[-1][1](spark, docs, corpus_dir)
    assert decoded(encoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_empty_tables(spark, corpus):
    assert run(spark, corpus()).collect() == []
