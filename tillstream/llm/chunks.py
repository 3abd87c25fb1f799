"""Encode texts in chunks, caching results to avoid re-encoding repeated chunks."""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillstream.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
)

# Larger slices mean fewer cache lookups for the same frequent chunks.
CHUNK_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20
_SLOT_BITS = 23

_SPLIT_PUNCTUATION = ".,!?:;#$%&*"
_SPACE, _STOP, _LETTER = 1, 2, 4
_BYTE_CLASSES = bytes(
    _SPACE * byte.isspace()
    + _STOP * (byte in _SPLIT_PUNCTUATION.encode())
    + _LETTER * byte.isalpha()
    for byte in (bytes([value]) for value in range(256))
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]


def is_single_chunk(token: str) -> bool:
    """Return True if no chunk boundary can fall inside `token`."""
    return not any(
        character.isspace() or character in _SPLIT_PUNCTUATION for character in token
    )


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split between texts, at the start of whitespace, and between an ASCII letter and `_SPLIT_PUNCTUATION`."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) | (after == _STOP) & (
        before == _LETTER
    )
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_non_ascii[np.isin(data[after_non_ascii - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _slots(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk to a cache slot using its length and its first and last eight bytes."""
    data, offsets = to_byte_buffer(chunks)
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    head = words[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    tail = words[np.maximum(offsets[1:] - 8, 0)] * (lengths > 8)
    return (
        mix64(mix64(mix64(head) + tail) + lengths.astype(np.uint64))
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


class ChunkEncoder:
    """Caching encoder from texts to lists of ids. Tokens must never span a `_chunk_offsets` boundary.

    `encode_chunks` is called only for cache misses and returns a list of 32-bit ids per chunk. A chunk is evicted
    on a slot collision or when the cache is full, which affects performance but not results.
    """

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._forget()

    def _forget(self) -> None:
        self._entry_of = np.zeros(1 << _SLOT_BITS, np.int32)
        self._chunks, self._packed_ids = pa.array([""]), pa.array([b""])

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and inserting any that are missing."""
        slots = _slots(distinct_chunks)
        entries = self._entry_of[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(entries), distinct_chunks)
        )
        if len(misses):
            self._entry_of[slots[misses]] = entries[misses] = len(
                self._chunks
            ) + np.arange(len(misses))
            ids = self._encode_chunks(uncached_chunks := distinct_chunks.take(misses))
            packed = to_binary_array(
                ids.flatten().to_numpy(), 4 * lengths_to_offsets(ids.value_lengths())
            )
            self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
            self._packed_ids = pa.concat_arrays([self._packed_ids, packed])
        return entries

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._packed_ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = to_byte_buffer(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = (
            to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        entries = self._entries(chunks.dictionary)
        ids, id_offsets = to_byte_buffer(
            self._packed_ids.take(entries).take(chunks.indices)
        )
        return to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4
        )


class _LazyValue:
    def __init__(self, factory: Callable, args: tuple):
        self._build = factory
        self._arguments = args
        self._value = None

    def get(self):
        if self._value is None:
            self._value = self._build(*self._arguments)
        return self._value


def lazy_per_worker(factory: Callable, *args) -> Callable[[], Any]:
    """Return a getter that builds `factory(*args)` once per Python worker. `args` must be small enough to broadcast."""
    broadcast = SparkSession.active().sparkContext.broadcast(_LazyValue(factory, args))
    return lambda: broadcast.value.get()
