"""Helpers for processing Arrow data with NumPy in bounded chunks and building Arrow results."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times the text size, so this determines Python worker memory use.
CHUNK_BYTES = 2 << 20

Data = TypeVar("Data")
Built = TypeVar("Built")


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split consecutive items into chunks that exceed ``limit`` by at most their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit))
    )


def iter_releasing_memory(batches: Iterator[Data]) -> Iterator[Data]:
    """Yield batches, releasing unused Arrow memory after each so idle workers do not retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts, after cleaning them with :func:`sanitize_text`."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
                yield func(texts[chunk])

    return F.arrow_udf(process_chunks, return_type)(sanitize_text(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Callers must bound group sizes and use non-null integer keys.

    Unlike ``applyInArrow``, this sends many groups per batch, reducing overhead for small groups.
    """

    def iter_group_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in iter_releasing_memory(batches):
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for _, parts in groupby(iter_group_slices(batches), itemgetter(0)):
            for result in func(pa.concat_batches([part for _, part in parts])):
                buffer.append(result)
                buffered_rows += max(len(result), 1)
                if buffered_rows >= 5000:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast raw ``data`` and return a getter that computes ``build(data)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the ``data`` buffer and byte ``offsets``."""
    buffers = [pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
