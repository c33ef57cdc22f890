"""Arrow helpers for passing text and grouped rows to NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate chunk size. Limits memory use, since intermediate arrays take tens of bytes per byte of text.
CHUNK_BYTES = 1 << 20
_ROWS_PER_OUTPUT_BATCH = 2_000


def sanitize_text(column: str) -> Column:
    """Normalize a text column for all operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values, and their start offsets followed by the final end offset."""
    values = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays)
    )


def map_texts(
    column: str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` is called once per task and must yield one array per input chunk, with one value per text.
    """

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[chunk_slice]
            for texts in batches
            for chunk_slice in iter_chunk_slices(texts)
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in every filter on its result.
    return F.arrow_udf(process_chunks, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the rows it yields.

    Keys must be non-null integers, and the caller is responsible for bounding group size. Unlike ``applyInArrow``,
    this sends many small groups to Python in one batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for group in _iter_groups(batches, keys):
            rows.extend(func(group))
            if len(rows) >= _ROWS_PER_OUTPUT_BATCH:
                yield to_record_batch(rows)
                rows = []
        if rows:
            yield to_record_batch(rows)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_batches, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if group_batches and key != current_key:
                yield pa.concat_batches(group_batches)
                group_batches = []
            current_key = key
            group_batches.append(batch[start:stop])
    if group_batches:
        yield pa.concat_batches(group_batches)
