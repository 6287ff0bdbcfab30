"""Helpers for applying a function to whole documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from routebook.llm.arrays import run_start_mask

MIB = 1024 * 1024


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes or list items of ``column``.

    Rows are never split, so a slice may exceed ``size`` by up to one row.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy()
        start_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        boundaries = [
            *np.flatnonzero(run_start_mask(start_offsets // size)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Iterable[Any]],
    schema: str,
    keep_columns: Sequence[Column | str] = ("doc_id",),
    size: int = MIB,
) -> DataFrame:
    """Apply ``batch_fn`` to the document texts, returning one row per input row.

    ``batch_fn`` receives about ``size`` bytes of text and returns one sequence per field of
    ``schema``. The output contains ``keep_columns`` followed by those fields.
    """
    input_df = docs.select(*keep_columns, text_bytes())
    new_fields = StructType.fromDDL(schema).fields
    output_schema = StructType([*input_df.schema.fields[:-1], *new_fields])
    column_names = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size):
            results = zip(batch_fn(batch["text"].to_pylist()), arrow_types, strict=True)
            new_columns = [
                (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
                for values, arrow_type in results
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns], names=column_names
            )

    return input_df.mapInArrow(process_partition, output_schema)
