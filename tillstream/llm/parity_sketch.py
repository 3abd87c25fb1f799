"""Parity sketches of shingle sets, used to generate join keys and to match the texts that share them.

A sketch is divided into blocks. Each shingle's hash selects a block, flips one of its parity bits and is XORed
into its checksum. Shingles common to two sets cancel out, so both the Hamming distance of their parity bits and
the number of differing blocks are bounded by the size of their symmetric difference. By the pigeonhole principle,
sets that differ in fewer shingles than there are blocks have at least one identical block.

Sets of similar size form a *band* and use the same number of blocks. A pair belongs to the band of its smaller set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.batches import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_starts,
    to_struct_array,
    split_words,
)

KEYS_SCHEMA = (
    "n_shingles bigint, bands array<struct<band: int, spare: int, keys: array<bigint>>>"
)
_ONE = np.uint64(1)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match when the Jaccard similarity of their sets of `words`-word shingles is at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive and percent 1 to 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text. If it has too few words, they form a single shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared) > 0

    def hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        hashes_by_length = [word_hashes[:0], mix64(word_hashes)]
        for length in range(1, self.words):
            hashes_by_length.append(
                mix64(hashes_by_length[-1][:-1] + word_hashes[length:])
            )
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            length = min(self.words, end - start)
            sorted_hashes = np.sort(hashes_by_length[length][start : end - length + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]

    def numbered(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's exact shingle set as integer ids, which are comparable only within this batch."""
        words = split_words(pc.ascii_lower(texts))
        codes = words.codes.astype(np.int64)
        ids_by_length = [codes[:0], codes]
        for length in range(1, self.words):
            ngram_keys = pa.array(
                ids_by_length[-1][:-1] * len(words.vocabulary) + codes[length:]
            )
            ids_by_length.append(
                ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            length = min(self.words, end - start)
            yield np.unique(ids_by_length[length][start : end - length + 1]) * (
                self.words + 1
            ) + length

    def max_difference(self, size_sum):
        """Return the maximum symmetric difference size of two matching sets whose sizes add up to `size_sum`."""
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have matches. Band b covers sizes of bit length b."""
        return range(
            max(1, (-(-size * self.percent // 100)).bit_length()), size.bit_length() + 1
        )

    def blocks(self, band: int) -> tuple[int, int]:
        """Return a band's total block count and the number of spare blocks beyond the pigeonhole minimum."""
        max_size = (1 << band) - 1
        max_diff = self.max_difference(max_size + self.largest_partner(max_size))
        n_spare = 6 + max_diff // 16
        return max_diff + 1 + n_spare, n_spare


def _assign_blocks(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map each hash to a block index, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).view(
        np.int64
    )


def _join_keys(
    hashes: np.ndarray, band: int, similarity: SimilaritySettings
) -> np.ndarray:
    """Return a set's join keys for a band. Matching sets in that band share more keys than it has spare blocks.

    Uses prefix filtering: if at most d blocks differ, the first d + n blocks of both sets, in a global order, have
    n in common. Blocks with more shingles sort first because they are less likely to be equal by chance.
    """
    size, (n_blocks, n_spare) = len(hashes), similarity.blocks(band)
    counts = np.bincount(_assign_blocks(hashes, n_blocks), minlength=n_blocks)
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(mix64(hashes)))[
        lengths_to_offsets(counts)
    ]
    keys = (
        prefix_xor[1:]
        ^ prefix_xor[:-1]
        ^ mix64(np.arange(band << 32, (band << 32) + n_blocks, dtype=np.uint64))
    )
    max_match_size = (
        similarity.largest_partner(size)
        if band == size.bit_length()
        else (1 << band) - 1
    )
    block_order = np.argsort(
        255 - np.minimum(counts, 255).astype(np.uint8), kind="stable"
    )
    return keys[
        block_order[: similarity.max_difference(size + max_match_size) + 1 + n_spare]
    ].view(np.int64)


def sketch_keys(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Return each text's distinct shingle count and its join keys per band."""
    hash_sets = list(similarity.hashes(texts))
    text_bands = [similarity.bands(len(hashes)) for hashes in hash_sets]
    keys = [
        _join_keys(hashes, band, similarity)
        for hashes, bands in zip(hash_sets, text_bands)
        for band in bands
    ]
    entries = to_struct_array(
        band=pa.array([band for bands in text_bands for band in bands], pa.int32()),
        spare=pa.array(
            [similarity.blocks(band)[1] for bands in text_bands for band in bands],
            pa.int32(),
        ),
        keys=pa.array(keys, pa.list_(pa.int64())),
    )
    sizes = pa.array(map(len, hash_sets), pa.int64())
    return to_struct_array(
        n_shingles=sizes,
        bands=to_list_array(entries, lengths_to_offsets(list(map(len, text_bands)))),
    )


def parity_bits(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Compute the 32 parity bits of each block of a set."""
    bits = np.zeros(n_blocks + n_blocks % 2, np.uint32)
    np.bitwise_xor.at(
        bits,
        _assign_blocks(hashes, n_blocks),
        (_ONE << (hashes & np.uint64(31))).astype(np.uint32),
    )
    return bits.view(np.uint64)


class _SketchTile:
    """Parity sketches of the texts compared within one task."""

    def __init__(
        self, texts: Sequence[bytes], band: int, similarity: SimilaritySettings
    ):
        self.texts = pa.array(texts, pa.binary()).view(pa.string())
        self._similarity = similarity
        hash_sets, (n_blocks, _) = similarity.hashes(self.texts), similarity.blocks(
            band
        )
        self._sizes, self._sketches = map(
            np.array,
            zip(
                *((len(hashes), parity_bits(hashes, n_blocks)) for hashes in hash_sets)
            ),
        )

    def candidates(self, probe: int, labels: np.ndarray) -> list[int]:
        """Return the indices after `probe` that have a different label and are within the sketch distance bound."""
        indices = probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
        sizes = self._sizes
        distances = np.bitwise_count(
            self._sketches[indices] ^ self._sketches[probe]
        ).sum(axis=1, dtype=np.int64)
        distances = np.maximum(distances, abs(sizes[indices] - sizes[probe]))
        return indices[
            distances <= self._similarity.max_difference(sizes[indices] + sizes[probe])
        ].tolist()


def spanning_links(
    texts: Sequence[bytes],
    labels: np.ndarray,
    n_probes: int,
    band: int,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches involving the first `n_probes` texts, as index pairs into `texts`.

    Texts with the same label are already connected and are not compared, so there are fewer edges than texts.
    A pair is verified on its exact shingle sets only if the Hamming distance of its sketches allows a match.
    """
    tile = _SketchTile(texts, band, similarity)
    labels = labels.copy()
    for probe in range(min(n_probes, len(texts) - 1)):
        candidates = tile.candidates(probe, labels)
        shingles = candidates and similarity.shingles(texts[probe])
        for candidate in candidates:
            if labels[candidate] != labels[probe] and similarity.holds(
                shingles, similarity.shingles(texts[candidate])
            ):
                labels[labels == labels[candidate]] = labels[probe]
                yield probe, candidate


def measured_links(
    texts: Sequence[bytes],
    labels: np.ndarray,
    n_probes: int,
    band: int,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield every match in this band between one of the first `n_probes` texts and a later text with another label.

    Each result holds two indices into `texts` and the exact intersection and union sizes of their shingle sets.
    """
    tile = _SketchTile(texts, band, similarity)
    shingle_sets = list(similarity.numbered(tile.texts))
    for probe in range(n_probes):
        for candidate in tile.candidates(probe, labels):
            sizes = len(shingle_sets[probe]), len(shingle_sets[candidate])
            if min(sizes).bit_length() == band:
                n_shared = len(
                    np.intersect1d(
                        shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                    )
                )
                if 100 * n_shared >= similarity.percent * (sum(sizes) - n_shared):
                    yield probe, candidate, n_shared, sum(sizes) - n_shared
