"""Exact substring deduplication using Burrows-Wheeler transforms (BWT) of bounded-size shards.

The BWT of a whole corpus does not fit in one task, so the corpus is sharded by content. Each window
of the minimum length is keyed by its minimizer: the smallest hash among its n-grams. Identical
windows always share a key and adjacent windows usually do, so each text splits into fragments of
consecutive windows with the same key. All occurrences of a window then land in the same shard.

Initially, only offsets and hashes are shuffled. Fragments whose key occurs once cannot contain
duplicates, and identical fragments are deduplicated, so only the remainder is fetched and
transformed. A hot key with too many distinct fragments, such as at the boundary of a very common
passage, is split by recursing on those fragments with longer n-grams, up to the full window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    inline,
    lit,
    pmod,
    struct,
)

from routebook.llm.arrays import GOLDEN_GAMMA, from_binary_array, mix64, run_start_mask
from routebook.llm.batches import MIB, slice_batches, text_bytes
from routebook.llm.bwt import find_repeated_spans
from routebook.llm.staging import ROW_KEY, row_key, staged
from routebook.operators.grouping import aggregate_by_key

# Windows are keyed in batches of this size; an n-gram's position replaces its hash's low bits.
_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)
# Each fragment of a hot key is split into roughly this many parts.
_REFINEMENT_FACTOR = 8

# A chunk is a byte range of a document, starting at offset ``origin``.
_CHUNK_KEY = [*ROW_KEY, "origin"]
_FRAGMENT_SCHEMA = "row_id long, row_hash int, origin int, start int, end int, grams int, key long, digest long"
_SPAN_SCHEMA = "row_id long, row_hash int, start int, end int"


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 200,
    shard_bytes: int = MIB // 4,
    crowded_bytes: int = MIB,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns one row per (``doc_id``, ``text``) input row: ``doc_id``, ``n_bytes``, ``removed``
    (merged spans as ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes). ``kept``
    is binary because a span boundary may split a UTF-8 character. All occurrences are removed,
    including the first; they may overlap or be in the same document, but never cross documents.
    ``shard_bytes`` (target shard size) and ``crowded_bytes`` (hot key threshold) bound the work per
    transform and do not affect the result.

    Null text is treated as empty, and text is never truncated. Ids may be null or duplicated: each
    row is a separate document, so duplicate rows count as duplicate text. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < min_length <= MIB:
        raise ValueError("min_length must lie between 1 byte and 1 MiB")
    texts = docs.select("doc_id", *row_key(), text_bytes())
    chunks = texts.select(*ROW_KEY, lit(0).alias("origin"), "text")
    ngram_size = math.ceil(min_length / 3)
    spans = _find_repeated_spans(
        chunks, ngram_size, min_length, shard_bytes, crowded_bytes
    )
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(
        staged(spans_by_row).hint("shuffle_hash"), ROW_KEY, "left"
    )
    return texts_with_spans.select(
        "doc_id", "text", "spans.start", "spans.end"
    ).mapInArrow(
        _remove_spans,
        f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, "
        "removed array<struct<start: int, end: int>>, kept binary",
    )


def _find_repeated_spans(
    chunks: DataFrame,
    ngram_size: int,
    window_size: int,
    shard_bytes: int,
    crowded_bytes: int,
) -> DataFrame:
    """Return spans, as document byte offsets, that cover exactly the duplicated windows."""
    candidates = _fragments_with_shared_keys(chunks, ngram_size, window_size)
    location_aggs = [
        first(name).alias(name) for name in (*_CHUNK_KEY, "start", "end", "grams")
    ]
    variants = staged(
        candidates.groupBy("key", "digest").agg(
            count("*").alias("copies"), *location_aggs
        )
    )
    duplicates = candidates.join(
        variants.filter("copies > 1"), ["key", "digest"], "left_semi"
    )
    spans = duplicates.select(*ROW_KEY, "start", "end")

    # Exact duplicates match in full; keep one representative to compare with the other fragments.
    total_bytes = F.sum(col("end") - col("start"))
    is_undecided = expr("sum(grams) > 1 AND min(copies) = 1")
    can_split = lit(ngram_size < window_size)
    keys = aggregate_by_key(
        variants,
        ["key"],
        undecided=is_undecided,
        hot=can_split & (total_bytes > crowded_bytes),
    )
    fragments = staged(
        _attach_fragment_bytes(variants.join(keys.filter("undecided"), "key"), chunks)
    )
    bytes_by_hot_flag = dict(fragments.groupBy("hot").agg(total_bytes).collect())

    if False in bytes_by_hot_flag:
        shard_id = pmod("key", lit(math.ceil(bytes_by_hot_flag[False] / shard_bytes)))
        shards = (
            fragments.filter("NOT hot").withColumn("shard", shard_id).groupBy("shard")
        )
        spans = spans.union(
            shards.applyInArrow(
                lambda shard: _find_shard_spans(shard, window_size), _SPAN_SCHEMA
            )
        )
    if True in bytes_by_hot_flag:
        hot_chunks = fragments.filter("hot").select(
            *ROW_KEY, col("start").alias("origin"), "text"
        )
        next_ngram_size = window_size - (window_size - ngram_size) // _REFINEMENT_FACTOR
        spans = spans.union(
            _find_repeated_spans(
                hot_chunks, next_ngram_size, window_size, shard_bytes, crowded_bytes
            )
        )
    return spans


def _fragments_with_shared_keys(
    chunks: DataFrame, ngram_size: int, window_size: int
) -> DataFrame:
    def split_into_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        powers = np.cumprod(np.full(_WINDOWS_PER_BATCH + window_size, GOLDEN_GAMMA))
        for batch in slice_batches(batches, "text", 4 * MIB):
            data, offsets = from_binary_array(batch["text"])
            fragment_batches = list(
                _generate_fragments(data, offsets, ngram_size, window_size, powers)
            )
            if not fragment_batches:
                continue
            row_indices, starts, ends, keys, ngram_counts = (
                np.concatenate(part) for part in zip(*fragment_batches)
            )
            view, hash_fn = memoryview(data), xxhash.xxh3_64_intdigest
            digests = [
                hash_fn(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            shift = batch["origin"].to_numpy()[row_indices] - offsets[row_indices]
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in _CHUNK_KEY}
                | {
                    "start": (starts + shift).astype(np.int32),
                    "end": (ends + shift).astype(np.int32),
                    "grams": ngram_counts.astype(np.int32),
                    "key": keys.view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
            )

    fragments = staged(chunks.mapInArrow(split_into_fragments, _FRAGMENT_SCHEMA))
    key_counts = fragments.groupBy("key").agg(F.sum("grams").alias("n"))
    duplicate_keys = staged(key_counts.filter("n > 1").select("key"))
    return staged(
        fragments.join(duplicate_keys.hint("shuffle_hash"), "key", "left_semi")
    )


def _generate_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    ngram_size: int,
    window_size: int,
    powers: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row index, start, end, key and minimizer count of each run of same-key windows.

    Two identical windows have their minimizers at different positions, so a key must come from at
    least two n-grams to indicate a duplicate. Full-window keys are the final fallback: each window
    gets its own fragment, so all fragments with such a key are identical.
    """
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        batch_data = data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ]
        prefix_sums = np.zeros(len(batch_data) + 1, np.uint64)
        np.cumsum(batch_data * powers[: len(batch_data)], out=prefix_sums[1:])
        hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        hashes *= powers[::-1][: len(hashes)]
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, window_size - ngram_size + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step

        # Also split runs where windows start or stop crossing a text boundary.
        is_run_start = run_start_mask(minimizers)
        boundaries = np.concatenate([offsets, offsets - window_size + 1]) - batch_start
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        runs = np.flatnonzero(is_run_start)
        starts = batch_start + runs
        ends = batch_start + np.append(runs[1:], len(is_run_start)) + window_size - 1
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = ends <= offsets[row_indices + 1]
        keys = mix64(hashes[minimizers[runs[in_bounds]] & _POSITION_MASK])
        row_indices = row_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        first_runs = np.flatnonzero(
            run_start_mask(keys)
            | run_start_mask(row_indices)
            | (ngram_size == window_size)
        )
        counts = np.diff(first_runs, append=len(keys))
        yield row_indices[first_runs], starts[first_runs], ends[
            first_runs + counts - 1
        ], keys[first_runs], counts


def _attach_fragment_bytes(fragments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each fragment's text, joining each chunk once regardless of its fragment count."""
    locations = collect_list(struct("key", "hot", "start", "end")).alias("places")
    locations_by_chunk = (
        fragments.groupBy(*_CHUNK_KEY).agg(locations).hint("shuffle_hash")
    )
    # Bind the text to a lambda variable; otherwise Spark copies the full text for every fragment.
    slice_expr = expr("""transform(array(text), whole -> transform(places, p -> struct(
            p.key, p.hot, p.start, p.end,
            substring(whole, p.start - origin + 1, p.end - p.start) AS text
        )))[0]""")
    return chunks.join(locations_by_chunk, _CHUNK_KEY).select(
        *ROW_KEY, inline(slice_expr)
    )


def _find_shard_spans(shard: pa.Table, window_size: int) -> pa.Table:
    row_indices, starts, ends = find_repeated_spans(
        *from_binary_array(shard["text"].combine_chunks()), window_size
    )
    origins = shard["start"].to_numpy()[row_indices]
    return pa.table(
        {name: shard[name].take(row_indices) for name in ROW_KEY}
        | {
            "start": (origins + starts).astype(np.int32),
            "end": (origins + ends).astype(np.int32),
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in slice_batches(batches, "text", 4 * MIB):
        texts, removed_spans, deduped_texts = batch["text"].to_pylist(), [], []
        for text, starts, ends in zip(
            texts, batch["start"].to_pylist(), batch["end"].to_pylist()
        ):
            merged_spans: list[tuple[int, int]] = []
            for start, end in sorted(zip(starts or (), ends or ())):
                if merged_spans and start <= merged_spans[-1][1]:
                    merged_spans[-1] = (
                        merged_spans[-1][0],
                        max(end, merged_spans[-1][1]),
                    )
                else:
                    merged_spans.append((start, end))
            boundaries = [
                0,
                *(offset for span in merged_spans for offset in span),
                len(text),
            ]
            removed_spans.append(merged_spans)
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array([len(text) for text in texts], pa.int64()),
                "removed": pa.array(removed_spans, spans_type),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
