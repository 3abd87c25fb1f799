"""Shared executor-side helpers for the corpus operators: process Arrow text batches as bytes, words and rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.steps import ship_library

SLICE_BYTES = 1 << 20
ID_LIST_TYPE = pa.list_(pa.int32())


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized value gets its own slice."""
    offsets, start = lengths_to_offsets(sizes + 1), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values.slice(start, end - start)
        start = end


def _enable_memory_reuse() -> None:
    """Make the worker reuse memory for NumPy temporaries, avoiding repeated page faults on each slice.

    The C allocator returns freed blocks to the OS unless a larger block has already been freed.
    """
    np.empty(31 << 20, np.uint8)


def batch_function(
    func: Callable[[pa.Array], Iterable[pa.Array]], schema: StructType | str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each input batch to one or more result batches."""
    ship_library(SparkSession.active().sparkContext)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _enable_memory_reuse()
        for batch in batches:
            yield from func(batch)

    # Catalyst would inline a deterministic UDF into a filter on its result, evaluating it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()


def text_function(
    func: Callable[[pa.Array], pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded batches of whole texts, treating null as empty."""

    def apply_to_slices(texts: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return (
            func(batch.fill_null("").cast(pa.string()))
            for batch in slice_by_size(texts, sizes, slice_bytes)
        )

    return batch_function(apply_to_slices, schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library to the executors first."""
    ship_library(df.sparkSession.sparkContext)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _enable_memory_reuse()
        return func(batches)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable, schema: pa.Schema, size: Callable = lambda row: 100
) -> DataFrame:
    """Transform each partition's iterator of tuples with `func`. `size` estimates an output row's size in bytes."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(func(iter_rows(batches)), size, SLICE_BYTES):
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema)

    return map_batches(df, apply, from_arrow_schema(schema))


def values_of(column: pa.Array) -> list:
    """Convert an Arrow array to a list of Python objects."""
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, converting 1,000 rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from zip(*map(values_of, batch.slice(start, 1000).columns))


def batch_by_size(items: Iterable, size: Callable, target_size: int) -> Iterator[list]:
    """Group consecutive items into batches, flushing each once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that sums of the results are well-distributed hashes."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the value offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` index into the distinct `vocabulary`, and `offsets` delimit the texts."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return EncodedWords(
        encoded.indices.to_numpy()[is_nonempty], offsets, encoded.dictionary
    )
