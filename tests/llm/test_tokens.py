import base64
import random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from routebook.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    Encoder,
    decode_tokens,
    encode_texts,
)
from routebook.llm.queries import byte_bpe_round_trip, token_counts
from routebook.llm.token_counts import (
    FALLBACK_PENALTY,
    UnigramVocabulary,
    count_tokens,
    read_pieces,
)
from routebook.llm.tokenizer_files import (
    BYTE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    random_text,
    sha256,
    with_conflicting_columns,
)


def tiktoken_encoder(name):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS_FILE))


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("remembered", [0, 2**30])
def test_token_ids_match_tiktoken_on_edge_case_text(monkeypatch, name, remembered):
    monkeypatch.setattr("routebook.llm.byte_bpe._REMEMBERED_BYTES", remembered)
    rng = random.Random(0)
    fragments = [
        *"aaab  \n\t'sé1²٣漢😀\x00\x1c\x85\xa0́.=-",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(3000)]
    texts += [
        unit * count
        for unit in ("a", "ab", " ", "=", "漢")
        for count in (*range(70), 3001)
    ]
    texts += [
        "".join(rng.choices("ACGTeht", k=count)) for count in (4095, 4096, 20_000)
    ]
    encoder = Encoder(BytePairCodec.from_file(get_tokenizer_path(name)))
    encoder.encode([text.encode() for text in texts[:1000]])
    ids = encoder.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(tiktoken_encoder(name), texts))
    assert encoder.codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_round_trip_matches_tiktoken(spark, sample_dir, sample_texts):
    actual = index_by_id(byte_bpe_round_trip(spark, sample_dir))
    encode = tiktoken_encoder(BYTE_RANKS_FILE)
    for doc_id, text in sample_texts.items():
        ids = encode(text)
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )


def test_round_trip_preserves_edge_cases_and_long_texts(documents, codec):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 200_000)),
        *[(9, "z" * 200_000)] * 2,
    ]
    encoded_df = encode_texts(with_conflicting_columns(documents(rows)), codec)
    decoded = [tuple(row) for row in decode_tokens(encoded_df, codec).collect()]
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert encode_texts(documents([None]), codec, round_trip=True).first() == (
        0,
        [],
        b"",
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, codec):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [50256]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = [
        row.decoded for row in decode_tokens(encoded_df.coalesce(1), codec).collect()
    ]
    assert decoded == [b"ab", b"", None, None, None, None]


def reference_viterbi(text, pieces):
    """Count the tokens in the text's best segmentation, without pre-tokenization or a trie."""
    data = b" " + text if text else b""
    fallback_score = min(pieces.values()) - FALLBACK_PENALTY
    pieces, best = {bytes([byte]): fallback_score for byte in data} | pieces, [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [start for start in reversed(range(end)) if data[start:end] in pieces]
        candidates = [
            (best[start][0] + pieces[data[start:end]], best[start][1] + 1)
            for start in starts
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4).map(str.encode),
        st.integers(-6, -1),
        min_size=1,
    ),
    st.lists(st.text("ab éc", max_size=25).map(str.encode), min_size=1, max_size=6),
)
def test_trie_counts_match_reference_viterbi_including_ties(pieces, texts):
    *_, counts = UnigramVocabulary.of(pieces).count(texts)
    assert counts.tolist() == [reference_viterbi(text, pieces) for text in texts]


def test_long_pre_token_counts_match_reference_viterbi():
    rng = random.Random(0)
    pieces = {
        bytes(rng.choices(b"ab", k=rng.randint(1, 6))): -rng.randint(1, 6)
        for _ in range(40)
    }
    texts = [bytes(rng.choices(b"ab", k=count)) for count in (*range(509, 520), 1200)]
    *_, counts = UnigramVocabulary.of(pieces).count(texts)
    assert counts.tolist() == [reference_viterbi(text, pieces) for text in texts]


def test_sample_counts_match_huggingface_unigram(spark, sample_dir, sample_texts):
    pieces = read_pieces(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = Unigram(
        special_tokens + [(piece.decode(), score) for piece, score in pieces.items()],
        0,
        True,
    )
    actual = {
        doc_id: row.n_tokens
        for doc_id, row in index_by_id(token_counts(spark, sample_dir)).items()
    }
    assert actual == {
        doc_id: len(model.tokenize(f" {text}")) for doc_id, text in sample_texts.items()
    }


def test_count_tokens_handles_edge_cases_and_long_texts(documents):
    rows = [
        (0, None),
        (1, ""),
        (None, "é"),
        (2, "a" * 20_001),
        *[(3, "aa " * 10**5)] * 2,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(rows)), {b"a": -3, b"aa": -1, b" aa": -1}
    )
    counts = [(row.doc_id, row.n_tokens) for row in counts_df.collect()]
    assert counts == [
        (0, 0),
        (1, 0),
        (None, 3),
        (2, 10_001),
        (3, 100_001),
        (3, 100_001),
    ]


def test_empty_input_returns_no_rows(documents, codec):
    assert decode_tokens(encode_texts(documents([]), codec), codec).collect() == []
    assert count_tokens(documents([]), {b"a": -1}).collect() == []
