"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states emit symbols. Each frequent token has its own symbol. All other tokens map to one
shared symbol, whose probability is split in proportion to their smoothed corpus counts. The model
therefore covers the full vocabulary, which grows with the corpus and stays distributed. Only the
frequent tokens and the HMM parameters, both bounded in size, are broadcast.

Each Baum-Welch iteration reads all training texts and sums their expected counts across
partitions. The scaled forward algorithm then computes the exact likelihood of each full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)
from pyspark.sql.types import DoubleType, StructType

from routebook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    lookup_sorted,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from routebook.llm.batches import MIB, map_texts, slice_batches, text_bytes
from routebook.llm.hmm import HiddenMarkovModel
from routebook.llm.staging import staged
from routebook.llm.words import split_words

# Pseudocount added to every known token and to the single unknown token.
SMOOTHING = 0.1

_END_TOKEN = 0
_SHARED_SYMBOL = 0


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training settings for the language model.

    ``symbols`` limits the emission alphabet, and ``broadcast_tokens`` limits how many token counts
    are broadcast. The remaining counts are looked up with a join, so ``broadcast_tokens`` does not
    affect scores as long as it is well above ``symbols``.
    """

    states: int = 8
    passes: int = 5
    symbols: int = 4096
    broadcast_tokens: int = 2**18

    def __post_init__(self) -> None:
        if not 1 <= self.symbols <= 2**16:
            raise ValueError("symbols must lie between 1 and 65536")


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row (``doc_id``, ``text``).

    Texts are split on whitespace with A-Z lowercased, and an end token is appended. Tokens are
    compared as 64-bit hashes. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under a smoothed unigram
    model), ``score`` (log10 probability under the HMM) and ``perplexity`` (per token, under the
    HMM).

    Null text is treated as empty and contains only the end token. Texts are never truncated. Rows
    where ``held_out`` is null are held out. Null and duplicate ids pass through without
    deduplication. With no training data, every token is unknown and all scores are 0. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = docs.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    training = rows.filter("NOT held_out").select(text_bytes())
    partial_counts = training.mapInArrow(_count_tokens, "token long, n long")
    vocabulary = staged(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    total_tokens, vocab_size, min_count = _compute_vocabulary_stats(
        vocabulary, config.broadcast_tokens
    )
    total_mass = total_tokens + SMOOTHING * (vocab_size + 1)

    frequent_vocab = vocabulary.filter(col("n") >= min_count).toArrow().sort_by("token")
    tokens = frequent_vocab["token"].to_numpy()
    counts = frequent_vocab["n"].to_numpy()
    top_indices = np.argsort(-counts, kind="stable")[: config.symbols - 1]
    symbols = np.full(len(tokens), _SHARED_SYMBOL, np.uint16)
    symbols[top_indices] = 1 + np.arange(len(top_indices))
    shared_mass = (
        total_tokens
        - int(counts[top_indices].sum())
        + SMOOTHING * (vocab_size - len(top_indices) + 1)
    )
    frequencies = np.append(shared_mass, counts[top_indices] + SMOOTHING) / total_mass

    encoded = _encode_texts(rows, tokens, counts, symbols)
    encoded = staged(encoded.withColumn("row", monotonically_increasing_id()))
    hmm = _train_hmm(
        encoded.filter("NOT held_out").select("symbols"), frequencies, config
    )
    scored = _with_likelihoods(encoded.drop("rare"), hmm)
    rare_stats = _join_rare_token_counts(
        encoded, vocabulary.filter(col("n") < min_count)
    )
    joined = scored.join(rare_stats, "row", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )

    log_counts, log_shared = (
        col(name) + col("rare_gain") for name in ("logs", "shared_logs")
    )
    score = col("likelihood") + log_shared - col("n_shared") * math.log10(shared_mass)
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_frequent") + col("rare_known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_arrays = [
            _tokenize(chunk["text"].to_pylist())[0]
            for chunk in slice_batches([batch], "text", MIB)
        ]
        if token_arrays:
            tokens, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
            yield pa.record_batch({"token": tokens, "n": counts})


def _compute_vocabulary_stats(
    vocabulary: DataFrame, limit: int
) -> tuple[int, int, int]:
    """Return the token total, vocabulary size and a count cutoff met by at most ``limit`` entries."""
    histogram = vocabulary.groupBy(length(F.bin("n")).alias("bits")).agg(
        count("*"), F.sum("n")
    )
    total_tokens, vocab_size, min_count = 0, 0, 1
    for bits, n_distinct, n_occurrences in sorted(histogram.collect(), reverse=True):
        total_tokens = total_tokens + n_occurrences
        vocab_size = vocab_size + n_distinct
        if vocab_size > limit:
            min_count = max(min_count, 2**bits)
    return total_tokens, vocab_size, min_count


def _encode_texts(rows: DataFrame, *vocab_arrays: np.ndarray) -> DataFrame:
    """Encode each text as symbols and sum its log counts using the broadcast vocabulary.

    Tokens outside that vocabulary are listed in ``rare`` and treated as unknown at this stage.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocab_arrays)

    def encode_batch(texts: Sequence[bytes]) -> list[np.ndarray | pa.Array]:
        known_tokens, counts, known_symbols = broadcast_vocab.value
        tokens, offsets = _tokenize(texts)
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        vocab_indices = lookup_sorted(known_tokens, unique_tokens)
        symbols = np.append(known_symbols, np.uint16(_SHARED_SYMBOL))[vocab_indices][
            inverse
        ]
        log_counts = np.log10(np.append(counts, 0)[vocab_indices] + SMOOTHING)[inverse]
        is_rare = (vocab_indices < 0)[inverse]
        is_shared = symbols == _SHARED_SYMBOL
        return [
            np.diff(offsets),
            segment_sums(~is_rare, offsets),
            segment_sums(is_shared, offsets),
            segment_sums(log_counts, offsets),
            segment_sums(log_counts * is_shared, offsets),
            to_list_array(
                tokens[is_rare], sizes_to_offsets(segment_sums(is_rare, offsets))
            ),
            to_binary_array(symbols.view(np.uint8), 2 * offsets),
        ]

    schema = (
        "n_tokens long, n_frequent long, n_shared long, logs double, shared_logs double, "
        "rare array<long>, symbols binary"
    )
    return map_texts(rows, encode_batch, schema, ["doc_id", "held_out"])


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(batch["symbols"])
    return data.view(np.uint16), offsets // 2


def _train_hmm(
    sequences: DataFrame, frequencies: np.ndarray, config: LanguageModelConfig
) -> HiddenMarkovModel:
    hmm = HiddenMarkovModel.guess(frequencies, config.states)
    for _ in range(config.passes):
        hmm = _expected_counts(sequences, hmm).normalised(frequencies)
    return hmm


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> HiddenMarkovModel:
    """Compute expected counts per partition, then sum the resulting tables row by row."""
    state_columns = [f"state_{i}" for i in range(hmm.table.shape[1])]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(hmm.table.shape)
        for batch in slice_batches(batches, "symbols", 16 * MIB):
            table += hmm.expected_counts(*_unpack_sequences(batch)).table
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *table[nonzero_rows].T], names=["entry", *state_columns]
        )

    schema = ", ".join(["entry long", *(f"{name} double" for name in state_columns)])
    totals = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("entry")
        .sum(*state_columns)
        .toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in totals.columns)
    table = np.zeros(hmm.table.shape)
    table[row_indices] = np.column_stack(columns)
    return HiddenMarkovModel(table)


def _with_likelihoods(encoded: DataFrame, hmm: HiddenMarkovModel) -> DataFrame:
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols", 16 * MIB):
            likelihoods = pa.array(hmm.log10_likelihoods(*_unpack_sequences(batch)))
            yield batch.drop_columns("symbols").append_column("likelihood", likelihoods)

    schema = StructType(list(encoded.drop("symbols").schema)).add(
        "likelihood", DoubleType()
    )
    return encoded.mapInArrow(score_partition, schema)


def _join_rare_token_counts(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each row's rare tokens found in ``vocabulary`` and sum their log count corrections."""
    rare_tokens = encoded.select("row", explode("rare").alias("token"))
    matched = rare_tokens.join(vocabulary.hint("shuffle_hash"), "token")
    gain = log10((col("n") + SMOOTHING) / SMOOTHING)
    return staged(
        matched.groupBy("row").agg(
            count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
        )
    )
