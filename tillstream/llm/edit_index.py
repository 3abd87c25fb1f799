"""Find approximate matches of benchmark items in texts using word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Walks over similar
sequences resynchronize after an edit, so a small edit distance maps to a small Hamming distance. A *signature*
samples a few steps of one walk. Text windows that share a signature with an item become candidates, which are
verified by exact edit distance.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from tillstream.llm.batches import (
    ID_LIST_TYPE,
    mix64,
    lengths_to_offsets,
    run_starts,
    values_of,
)
from tillstream.llm.chunks import ChunkEncoder

# Match a single Han character, or a run of other letters, marks and digits.
_WORD_PATTERN = regex.compile(r"\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+", regex.V1)
_UNKNOWN, _PAST_END = 0, 1
_PIECE_WORDS = 64
_SAMPLED_STEPS = 3
_SIGNATURES_PER_WALK = 8
_CALIBRATION_TRIALS = 2000
_WALK_BATCH_SIZE = 1 << 15
MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for approximate matching.

    An item matches if its edit distance to some span of the text is at most `max_edit_share` times its word count.
    Items shorter than `min_words` are ignored because they would match by chance. Walks are added until `recall`
    is reached on simulated copies with the maximum allowed edits. Exact copies are always found.
    """

    max_edit_share: float = 0.2
    min_words: int = 8
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.35
            and self.min_words >= 3
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "max_edit_share must be 0 to 0.35, min_words 3 or more, and recall between 0 and 1"
            )

    def max_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `n_words` words."""
        return math.floor(self.max_edit_share * n_words + 1e-9)


def normalize_words(text: str) -> list[str]:
    """Split text into case-folded words for comparison, dropping punctuation and whitespace."""
    return _WORD_PATTERN.findall(text.casefold())


def substring_distance(item: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from `item` to any span of `text` (Myers' bit-vector algorithm, 1999)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(item)
    min_distance = len(item)
    for word in text:
        match_mask = match_masks.get(word, 0)
        vertical = match_mask | v_neg
        horizontal = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(vertical | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & vertical
    return min_distance


class _RandomWalks:
    """CGK random walks over fixed-size windows, with the steps sampled for each walk's signatures."""

    def __init__(self, size: int, count: int, rng: np.random.Generator):
        self._size = size
        self._coins = rng.integers(
            1 << 32, size=(2 * size, count, 1), dtype=np.uint32
        ) | np.uint32(1)
        # Sample one step from each segment of the walk, so a signature rarely includes the same word twice.
        stratified_samples = np.arange(_SAMPLED_STEPS)[:, None, None] + rng.random(
            (_SAMPLED_STEPS, count, _SIGNATURES_PER_WALK)
        )
        self._sampled = (stratified_samples * 2 * size / _SAMPLED_STEPS).astype(np.intp)
        self.windows_at_once = max(
            1, min(_WALK_BATCH_SIZE, 128 * _WALK_BATCH_SIZE // size) // count
        )

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Compute signatures for each row of `windows`, indexed by (walk, sample, window)."""
        n_steps, count, _ = self._coins.shape
        words = np.full((len(windows), n_steps), _PAST_END, np.uint32)
        words[:, : self._size] = windows
        words = (
            (mix64(words.astype(np.uint64) + np.uint64(1)) >> np.uint64(32))
            .astype(np.uint32)
            .ravel()
        )
        positions = np.tile(np.arange(len(windows)) * n_steps, (count, 1))
        embedding = np.empty((n_steps, count, len(windows)), np.uint32)
        for step in range(n_steps):
            embedding[step] = emitted = words.take(positions)
            positions += emitted * self._coins[step] >> 31
        walk_indices = np.arange(count)[:, None]
        signatures = np.arange(count * _SIGNATURES_PER_WALK, dtype=np.uint64).reshape(
            count, -1, 1
        )
        for sampled_steps in self._sampled:
            signatures = mix64(signatures) + embedding[sampled_steps, walk_indices]
        return signatures

    def each_lot(
        self, windows: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield memory-bounded batches of `row_indices` with their signatures, one column per window."""
        for start in range(0, len(row_indices), self.windows_at_once):
            batch = row_indices[start : start + self.windows_at_once]
            yield batch, self.signatures(windows[batch]).reshape(-1, len(batch))


def _simulate_edits(
    size: int, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the first `size` words of random items of `length` words and of copies with `n_edits` random edits."""
    pairs = rng.integers(2, 1 << 31, (2, _CALIBRATION_TRIALS, length + n_edits))
    for item, copy in zip(*pairs):
        words, new_words = item.tolist(), copy.tolist()
        for position, edit_type in zip(
            rng.integers(length - n_edits + 1, size=n_edits),
            rng.integers(3, size=n_edits),
        ):
            words[position : position + (edit_type > 0)] = [new_words.pop()] * int(
                edit_type < 2
            )
        copy[:size] = words[:size]
    return pairs[:, :, :size]


def _calibrate_walks(size: int, length: int, matching: MatchSettings) -> _RandomWalks:
    """Increase the number of walks until they reach the target recall on simulated edited copies."""
    rng = np.random.default_rng([matching.seed, size])
    items, copies = _simulate_edits(size, length, matching.max_edits(length), rng)
    for count in (math.ceil(1.5**power) for power in itertools.count(2)):
        walks = _RandomWalks(size, count, rng)
        trials = np.arange(_CALIBRATION_TRIALS)
        batches = zip(walks.each_lot(items, trials), walks.each_lot(copies, trials))
        if (
            sum((item == copy).any(axis=0).sum() for (_, item), (_, copy) in batches)
            >= matching.recall * _CALIBRATION_TRIALS
        ):
            return walks


class _LengthBucket:
    """Sorted signature index over the first `size` words of item pieces with similar lengths."""

    def __init__(
        self, size: int, pieces: dict[int, list[int]], matching: MatchSettings
    ):
        max_length = max(map(len, pieces.values()))
        self.size = size
        self._walks = _calibrate_walks(size, max_length, matching)
        # Each edit changes at most two word bigrams.
        self.min_known_pairs = size - 1 - 2 * matching.max_edits(max_length)
        windows = np.array([words[:size] for words in pieces.values()])
        signatures = np.hstack(
            [
                batch_signatures
                for _, batch_signatures in self._walks.each_lot(
                    windows, np.arange(len(pieces))
                )
            ]
        )
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures.ravel()[order]
        self._pieces = np.array(list(pieces), np.int32)[order % len(pieces)]
        # Most text signatures match no item; this single-hash Bloom filter rejects them with one lookup.
        self._taken = np.zeros(8 << len(order).bit_length(), bool)
        self._taken[self._slots(self._signatures)] = True

    def _slots(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.view(np.int64) & len(self._taken) - 1

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked piece ids and window starts for the windows at `starts` that share a signature with a piece."""
        for batch, signatures in self._walks.each_lot(
            np.lib.stride_tricks.sliding_window_view(words, self.size), starts
        ):
            hits = np.flatnonzero(self._taken[self._slots(signatures)])
            lower_bounds, upper_bounds = (
                np.searchsorted(self._signatures, signatures.flat[hits], side)
                for side in ("left", "right")
            )
            counts = upper_bounds - lower_bounds
            entries = np.arange(counts.sum()) + np.repeat(
                lower_bounds - lengths_to_offsets(counts)[:-1], counts
            )
            yield np.stack(
                (self._pieces[entries], np.repeat(batch[hits % len(batch)], counts))
            )


def _window_size(n_words: int) -> int:
    """Round a length down to three significant bits, so pieces of similar length share a window size."""
    unit = 1 << max(0, n_words.bit_length() - 3)
    return n_words // unit * unit


def _piece_bounds(n_words: int) -> Iterator[tuple[int, int]]:
    """Return piece bounds, splitting only long items. At least one piece has no more than its share of the edits."""
    count = max(1, n_words // _PIECE_WORDS)
    return itertools.pairwise(n_words * piece // count for piece in range(count + 1))


class EditIndex:
    """Signature index over benchmark items, built from (id, text) pairs."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], matching: MatchSettings
    ):
        self._matching, self._codes = matching, {}
        tokenized = [
            (item_id, words)
            for item_id, text in items
            if len(words := normalize_words(text)) >= matching.min_words
        ]
        self._ids = [item_id for item_id, _ in tokenized]
        self._items = [
            [self._codes.setdefault(word, len(self._codes) + 2) for word in words]
            for _, words in tokenized
        ]
        self._known_pairs = np.zeros(
            32 << sum(map(len, self._items)).bit_length(), bool
        )
        pieces_by_size, pieces = defaultdict(dict), []
        for item_idx, words in enumerate(self._items):
            self._known_pairs[self._pair_slots(np.array(words, np.uint32))] = True
            for start, end in _piece_bounds(len(words)):
                pieces_by_size[_window_size(end - start)][len(pieces)] = words[
                    start:end
                ]
                pieces.append((item_idx, start))
        self._item_of, self._offset_of = np.array(pieces, np.int64).reshape(-1, 2).T
        self._classes = [
            _LengthBucket(size, bucket_pieces, matching)
            for size, bucket_pieces in sorted(pieces_by_size.items())
        ]

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * np.uint32(0x9E3779B1) + words[1:] & np.uint32(
            len(self._known_pairs) - 1
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as a list of word codes. Out-of-vocabulary words map to `_UNKNOWN`."""
        get_code = self._codes.get
        return pa.array(
            [
                [get_code(word, _UNKNOWN) for word in normalize_words(text)]
                for text in values_of(chunks)
            ],
            ID_LIST_TYPE,
        )

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Return distinct candidates as piece ids and window starts, skipping windows with too few known bigrams."""
        candidates = [np.empty((2, 0), np.int64)]
        words = np.pad(
            words, (0, max((bucket.size for bucket in self._classes), default=1))
        )
        bigram_cumsum = np.append(
            np.int32(0),
            np.cumsum(self._known_pairs.take(self._pair_slots(words)), dtype=np.int32),
        )
        for bucket in self._classes:
            bigram_counts = (
                bigram_cumsum[bucket.size - 1 :] - bigram_cumsum[: 1 - bucket.size]
            )
            candidates += bucket.candidates(
                words, np.flatnonzero(bigram_counts >= bucket.min_known_pairs)
            )
        pieces, starts = np.concatenate(candidates, axis=1)
        return np.divmod(np.unique(pieces * len(words) + starts), len(words))

    def matches(self, texts: pa.ListArray) -> pa.Array:
        """Return the matching items and their minimum edit distances for each text, given as word codes."""
        words = texts.flatten().to_numpy().view(np.uint32)
        offsets = texts.offsets.to_numpy()
        pieces, starts = self._candidates(words)
        text_indices = np.minimum(
            np.searchsorted(offsets, starts, "right") - 1, len(texts) - 1
        )
        candidates = np.stack(
            (starts - self._offset_of[pieces], text_indices, self._item_of[pieces])
        )
        starts, text_indices, item_indices = candidates[:, np.lexsort(candidates)]
        # Merge nearby candidates for the same item and verify them as one span.
        boundaries = np.flatnonzero(
            run_starts(item_indices)
            | run_starts(text_indices)
            | (np.diff(starts, prepend=0) > _PIECE_WORDS)
        )
        spans = zip(
            text_indices[boundaries],
            item_indices[boundaries],
            starts[boundaries],
            np.maximum.reduceat(starts, boundaries),
        )
        results = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in spans:
            item = self._items[item_idx]
            max_edits = self._matching.max_edits(len(item))
            start = max(offsets[text_idx], start - 2 * max_edits)
            end = min(offsets[text_idx + 1], end + len(item) + 2 * max_edits)
            if (
                distance := substring_distance(item, words[start:end].tolist())
            ) <= results[text_idx].get(item_idx, max_edits):
                results[text_idx][item_idx] = distance
        return pa.array(
            [
                [(self._ids[item_idx], distances[item_idx]) for item_idx in distances]
                for distances in results
            ],
            MATCHES_TYPE,
        )


def searcher(index: EditIndex) -> Callable[[pa.Array], pa.Array]:
    """Build a function that matches texts against the index and returns a `MATCHES_TYPE` array."""
    encoder = ChunkEncoder(index.encode_chunks)
    return lambda texts: index.matches(encoder(texts))
