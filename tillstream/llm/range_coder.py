"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of three predictions:

- order 2: the id that most recently followed the previous two ids,
- order 1: the id that most recently followed the previous id,
- order 0: the frequency of each id in the block so far.

The weights are the running hit rates of the predictions. A block has up to nine segments of doubling length,
and the model is updated between them. The model is reset for every block, so blocks can be decoded
independently. Coding is vectorized across blocks, one per *lane* of a numpy array.

Block layout: the CRC-32 of the remaining bytes, the CRC-32 of the ids, the id count, the alphabet's byte length
(all unsigned 32-bit, little-endian), the delta-encoded alphabet of distinct ids, and the range-coded payload.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from tillstream.llm.batches import lengths_to_offsets

BLOCK_IDS = 8192
MAX_ID = (1 << 24) - 1

_HEADER = struct.Struct("<4I")
_PROBABILITY_BITS = 22
_FULL_RANGE = 1 << 62
_LOW_BITS = 30
# Order-2 contexts are reduced to this many bits by Fibonacci hashing (multiplier = 2**16 / golden ratio).
_PAIR_BITS = 9
_HASH_MULTIPLIER = 40503
# Symbols per chunk, and lanes per chunk in the encoder, sized to fit in the CPU cache.
_SYMBOLS_AT_ONCE, _LANES_AT_ONCE = 1 << 15, 64


class CorruptBlockError(ValueError):
    """Raised when an encoded block fails checksum validation."""


def _model_update_ranges(n_steps: int) -> Iterator[range]:
    """Yield the step ranges between model updates. Each segment doubles the number of steps covered."""
    start = 0
    while start < n_steps:
        stop = start + max(32, start)
        yield range(start, min(stop, n_steps))
        start = stop


class _ContextMixingModel:
    """Per-lane mixture distribution, computed with integer arithmetic only.

    Order 0 assigns each symbol an interval of the probability scale. Orders 1 and 2 each add their weight to the
    width of the symbol they predict. A *prediction* holds the order-0 interval starts of those two symbols.

    A symbol is the 1-based index of an id in its block's alphabet. Symbol 0 means no context or no prediction.
    `symbols` has two rows of zero padding, then one row per step, and one column per lane. The decoder fills it
    step by step; the encoder has it all up front, so it can query many steps of a segment at once.
    """

    def __init__(self, symbols: np.ndarray, alphabet_sizes: Sequence[int]):
        self._before_last = symbols
        self._last = symbols[1:]
        self._symbols = symbols[2:]
        self._sizes = np.array(alphabet_sizes) + 1
        lanes = np.arange(len(self._sizes))
        self._bases = lengths_to_offsets(self._sizes)[:-1]
        self._pair_bases = lanes << _PAIR_BITS
        self._counts = np.ones(self._sizes.sum(), np.int32)
        self._after_one = np.repeat(self._bases, self._sizes)
        self._after_two = np.repeat(self._bases, 1 << _PAIR_BITS)
        self._hits = np.empty((2, *symbols.shape), bool)
        self._hit_totals = np.zeros((2, len(lanes)), np.int64)
        # Per symbol: interval start, interval width, and the interval start of its most recent successor.
        self._entries = np.zeros((len(self._counts), 4), np.int32)
        self.learn(range(0))

    def parts(self, segment: range) -> Iterator[slice]:
        """Split a segment into slices of bounded size."""
        chunk_size = max(256, _SYMBOLS_AT_ONCE // len(self._sizes))
        return (
            slice(start, min(start + chunk_size, segment.stop))
            for start in segment[::chunk_size]
        )

    def _pairs(self, steps: slice | int) -> np.ndarray:
        return (
            self._before_last[steps] * _HASH_MULTIPLIER + self._last[steps]
        ) * _HASH_MULTIPLIER >> 16 - _PAIR_BITS

    def learn(self, segment: range) -> None:
        """Update the statistics from a completed segment and recompute the distribution for the next one."""
        for steps in self.parts(segment):
            slots = np.add(
                self._last[steps.start : steps.stop + 1].T,
                self._bases[:, None],
                order="C",
            )
            self._after_one[slots[:, :-1].ravel()] = successors = slots[:, 1:].ravel()
            self._after_two[
                np.add(
                    self._pairs(steps).T, self._pair_bases[:, None], order="C"
                ).ravel()
            ] = successors
            np.add.at(self._counts, successors, np.int32(1))
            order1_hits, order2_hits = self._hits[:, steps]
            self._hit_totals += np.sum(
                [order1_hits & ~order2_hits, order2_hits], axis=1, dtype=np.int16
            )

        # Reserve at least 1/256 of the scale for order 0, enough to give every count a nonzero width.
        scale = 1 << _PROBABILITY_BITS
        self._weights = (
            (scale - (scale >> 8)) * (self._hit_totals + 1) // (segment.stop + 16)
        ).astype(np.int32)
        totals = self._sizes + segment.stop
        self._unit = ((scale - self._weights.sum(axis=0)) // totals).astype(np.uint32)
        self._last_point = (self._unit * totals - 1 + self._weights.sum(axis=0)).astype(
            np.uint32
        )
        self._entries[:, 1] = widths = self._counts.view(np.uint32) * np.repeat(
            self._unit, self._sizes
        )
        starts = np.cumsum(widths, dtype=np.uint32) - widths
        self._entries[:, 0] = starts = starts - np.repeat(
            starts[self._bases], self._sizes
        )
        self._entries[:, 2], self._starts_after_two = (
            starts[self._after_one],
            starts.view(np.int32)[self._after_two],
        )

    def entries_before(self, steps: slice | int) -> np.ndarray:
        """Return the table entries of the symbols preceding the given steps."""
        return self._entries.take(self._bases + self._last[steps], axis=0)

    def predict(
        self, steps: slice | int, prev_entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction for steps of the current segment, given the preceding symbols' entries."""
        return (
            prev_entries[..., 2].copy(),
            self._starts_after_two[self._pair_bases + self._pairs(steps)],
        )

    def interval(
        self, steps: slice | int, entries: np.ndarray, prediction: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each entry's probability interval, and record prediction hits."""
        order0_start = entries[..., 0].copy()
        width = entries[..., 1]
        start = order0_start
        for predicted, weight, hits in zip(prediction, self._weights, self._hits):
            start = start + weight * (predicted < order0_start)
            width = width + weight * np.equal(predicted, order0_start, out=hits[steps])
        return start, width

    def symbol_finder(self) -> Callable[[np.ndarray, tuple], np.ndarray]:
        """Build the current segment's inverse CDF, which maps a point on the probability scale to its symbol."""
        symbols = (
            np.arange(len(self._counts)) - np.repeat(self._bases, self._sizes)
        ).astype(np.uint16)
        symbol_lookup = np.repeat(symbols, self._counts)
        lane_offsets = lengths_to_offsets(np.add.reduceat(self._counts, self._bases))[
            :-1
        ]
        (order1_weight, order2_weight), total_weight = self._weights, self._weights.sum(
            axis=0, dtype=np.int32
        )

        def find_symbol(point: np.ndarray, prediction: tuple) -> np.ndarray:
            # A finished lane keeps reading into the next block's payload, so its point may be out of range.
            point, (order1, order2) = (
                np.minimum(point, self._last_point).view(np.int32),
                prediction,
            )
            lower_weight = np.where(order1 < order2, order1_weight, order2_weight)
            point = np.minimum(
                point, np.maximum(point - lower_weight, np.minimum(order1, order2))
            )
            point = np.minimum(
                point,
                np.maximum(
                    point - (total_weight - lower_weight), np.maximum(order1, order2)
                ),
            )
            return symbol_lookup[lane_offsets + point.view(np.uint32) // self._unit]

        return find_symbol


def _compute_symbol_intervals(
    symbols: np.ndarray, alphabet_sizes: list[int]
) -> np.ndarray:
    """Return the interval starts and widths of all symbols, indexed by step and lane."""
    intervals = np.empty((2, len(symbols) - 2, len(alphabet_sizes)), np.int32)
    for first_lane in range(0, len(alphabet_sizes), _LANES_AT_ONCE):
        lanes = slice(first_lane, first_lane + _LANES_AT_ONCE)
        model = _ContextMixingModel(
            np.ascontiguousarray(symbols[:, lanes]), alphabet_sizes[lanes]
        )
        for segment in _model_update_ranges(len(symbols) - 2):
            for steps in model.parts(segment):
                entries = model.entries_before(slice(steps.start, steps.stop + 1))
                chunk_intervals = model.interval(
                    steps, entries[1:], model.predict(steps, entries[:-1])
                )
                intervals[0, steps, lanes], intervals[1, steps, lanes] = chunk_intervals
            if segment.stop < len(symbols) - 2:
                model.learn(segment)
    return intervals


def _encode_lanes(starts: np.ndarray, widths: np.ndarray) -> list[bytes]:
    """Range-encode each lane as a number that lies within all of its nested intervals."""
    n_lanes = starts.shape[1]
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, _FULL_RANGE)
    emitted_lanes = []
    emitted_lows = []
    for start, width in zip(starts, widths):
        span >>= _PROBABILITY_BITS
        low += span * start
        span *= width
        (renorm_lanes,) = (span < 1 << _LOW_BITS).nonzero()
        emitted_lanes.append(renorm_lanes.astype(np.min_scalar_type(n_lanes)))
        emitted_lows.append(low[renorm_lanes])
        low[renorm_lanes] = (emitted_lows[-1] & (1 << _LOW_BITS) - 1) << 32
        span[renorm_lanes] <<= 32

    def flush_lane(words: np.ndarray, final_low: int) -> bytes:
        # The 33rd bit of a word is a carry into the preceding words.
        value = int.from_bytes(words.astype(">u4")) + (
            int.from_bytes((words >> 32).astype(">u4")) << 32
        )
        return (value * _FULL_RANGE + final_low).to_bytes(8 + 4 * len(words))

    emitted_lanes = np.concatenate(emitted_lanes)
    words = (
        np.concatenate(emitted_lows)[np.argsort(emitted_lanes, kind="stable")]
        >> _LOW_BITS
    )
    return list(
        map(
            flush_lane,
            np.split(words, np.cumsum(np.bincount(emitted_lanes, minlength=n_lanes))),
            low.tolist(),
        )
    )


def _decode_lanes(
    payloads: list[bytes], lengths: list[int], alphabet_sizes: list[int]
) -> np.ndarray:
    """Decode the payloads into symbols, indexed by step and lane."""
    symbols = np.zeros((max(lengths) + 2, len(payloads)), np.uint16)
    lengths = np.array(lengths, np.int16)
    model = _ContextMixingModel(symbols, alphabet_sizes)
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
    cursor = lengths_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    value = words[cursor - 2].astype(np.int64) << 32 | words[cursor - 1]
    span = np.full(len(payloads), _FULL_RANGE)
    for segment in _model_update_ranges(len(symbols) - 2):
        find_symbol = model.symbol_finder()
        entries = model.entries_before(segment.start)
        for step in segment:
            prediction = model.predict(step, entries)
            span >>= _PROBABILITY_BITS
            symbols[step + 2] = find_symbol(
                (value.view(np.uint64) // span.view(np.uint64)).astype(np.uint32),
                prediction,
            )
            start, width = model.interval(
                step, entries := model.entries_before(step + 1), prediction
            )
            value -= span * start
            span *= width
            (renorm_lanes,) = (span < 1 << _LOW_BITS).nonzero()
            pos = cursor[renorm_lanes]
            value[renorm_lanes], cursor[renorm_lanes] = (
                value[renorm_lanes] << 32 | words.take(pos, mode="clip"),
                pos + 1,
            )
            span[renorm_lanes] <<= 32
        if segment.stop < len(symbols) - 2:
            model.learn(segment)
    return symbols[2:]


def _pack_alphabet(ids: np.ndarray) -> bytes:
    """Delta-encode sorted ids. Each delta is a run of bytes that sum to it, terminated by a byte below 255."""
    n_continuations, remainders = np.divmod(np.diff(ids, prepend=0), 255)
    ends = np.cumsum(n_continuations + 1)
    deltas = np.full(ends[-1], 255, np.uint8)
    deltas[ends - 1] = remainders
    return deltas.tobytes()


def _unpack_alphabet(packed: bytes) -> np.ndarray:
    deltas = np.frombuffer(packed, np.uint8)
    return np.cumsum(deltas, dtype="<u4")[deltas < 255]


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to `BLOCK_IDS` ids each. Every block is encoded independently of the others."""
    if not blocks:
        return []
    blocks, lengths = [
        np.asarray(ids).astype("<u4", copy=False) for ids in blocks
    ], list(map(len, blocks))
    if (
        not 0 < min(lengths) <= max(lengths) <= BLOCK_IDS
        or (largest_id := max(ids.max() for ids in blocks)) > MAX_ID
    ):
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids from 0 to {MAX_ID}")
    symbols = np.zeros((len(blocks), max(lengths) + 2), np.uint16)
    alphabets = []
    id_to_symbol = np.zeros(largest_id + 1, np.uint16)
    for lane, ids in enumerate(blocks):
        present = np.zeros(largest_id + 1, bool)
        present[indices := ids.astype(np.intp)] = True
        alphabets.append(alphabet := np.flatnonzero(present))
        id_to_symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        symbols[lane, 2 : 2 + len(ids)] = id_to_symbol[indices]
    starts, widths = _compute_symbol_intervals(symbols.T, list(map(len, alphabets)))
    for lane, length in enumerate(lengths):
        starts[length:, lane], widths[length:, lane] = 0, 1 << _PROBABILITY_BITS
    payloads = _encode_lanes(starts, widths)

    def serialize_block(ids: np.ndarray, alphabet: bytes, payload: bytes) -> bytes:
        body = (
            _HEADER.pack(0, zlib.crc32(ids), len(ids), len(alphabet))[4:]
            + alphabet
            + payload
        )
        return zlib.crc32(body).to_bytes(4, "little") + body

    return list(map(serialize_block, blocks, map(_pack_alphabet, alphabets), payloads))


def decode_blocks(encoded_blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks into arrays of uint32 ids. Raises `CorruptBlockError` on a checksum mismatch."""
    if not encoded_blocks:
        return []
    checksums = []
    lengths = []
    alphabets = []
    payloads = []
    for block in encoded_blocks:
        if len(block) < _HEADER.size or zlib.crc32(block[4:]) != int.from_bytes(
            block[:4], "little"
        ):
            raise CorruptBlockError("a block's bytes do not match their checksum")
        _, checksum, length, alphabet_bytes = _HEADER.unpack_from(block)
        checksums.append(checksum)
        lengths.append(length)
        alphabets.append(
            _unpack_alphabet(block[_HEADER.size : _HEADER.size + alphabet_bytes])
        )
        payloads.append(block[_HEADER.size + alphabet_bytes :])
    symbols = np.ascontiguousarray(
        _decode_lanes(payloads, lengths, list(map(len, alphabets))).T
    )
    blocks = [
        alphabet.take(lane[:length] - 1)
        for alphabet, lane, length in zip(alphabets, symbols, lengths)
    ]
    if list(map(zlib.crc32, blocks)) != checksums:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return blocks
