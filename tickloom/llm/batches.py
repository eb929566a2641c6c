"""Helpers that pass rows to NumPy code in Arrow chunks bounded by byte size, not row count.

Texts are never split, so task memory scales with the larger of the chunk size and the longest text.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    sizes_to_offsets,
    segment_sums,
    run_offsets,
    split_by_weight,
)

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 32


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. It receives valid UTF-8, with nulls made empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_release(batches):
            for chunk in split_by_weight(_estimate_row_bytes(texts), CHUNK_BYTES):
                yield func(texts[chunk])

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_release(batches):
            for chunk in split_by_weight(
                _estimate_row_bytes(batch["text"]), CHUNK_BYTES
            ):
                yield func(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    payload_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of complete groups, sized by the bytes in `payload_col`.

    Rows are grouped by the first of `sort_cols`, which must be numeric, and sorted by all of them.
    Small groups are batched into one call. The caller is responsible for bounding group size.
    """

    def process_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(batch[sort_cols[0]].to_numpy())
        for chunk in split_by_weight(
            segment_sums(_estimate_row_bytes(batch[payload_col]), offsets), CHUNK_BYTES
        ):
            yield func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in _with_memory_release(batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[sort_cols[0]].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            yield from process_groups(batch[:last_group_start])
        for batch in pending:
            yield from process_groups(batch)

    return (
        df.repartition(sort_cols[0])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_batches, schema)
    )


def build_list_array(sizes, **fields) -> pa.Array:
    """Build an array of struct lists with the given `sizes` from flat `fields` arrays."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), build_struct_array(**fields)
    )


def build_struct_array(**fields) -> pa.Array:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _with_memory_release[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Free unused Arrow memory after each batch so reused workers don't retain their peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
