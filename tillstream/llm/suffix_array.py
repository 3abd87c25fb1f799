"""Depth-limited suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from tillstream.llm.batches import run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5


def pack_uint64_words(data: bytes, padding: int = 0) -> np.ndarray:
    """Pack the eight bytes at each position into an order-preserving uint64, zero-padding past the end of `data`."""
    padded = data + bytes(padding + 8)
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1).astype(np.uint64)


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array of `data`, sorted by the first `depth` bytes of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007): a suffix's rank is the position of its group, each pass
    sorts a group by the ranks that follow its shared prefix, and singleton groups are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    indices = np.arange(size)
    sorted_depth = _INITIAL_DEPTH
    keys = (pack_uint64_words(data) >> np.uint64(64 - 8 * sorted_depth)).view(
        np.int64
    ) << _POSITION_BITS | indices
    while len(indices):
        # After the first pass the groups are already ordered, which merge sort takes advantage of.
        keys.sort(kind="stable" if sorted_depth > _INITIAL_DEPTH else "quicksort")
        suffix_array[indices] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth >= depth:
            break
        is_group_start = run_starts(keys >> _POSITION_BITS)
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        group_ranks = group_ranks[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            group_ranks << _POSITION_BITS | rank[step:][suffixes]
        ) << _POSITION_BITS | suffixes
        sorted_depth += step
    return suffix_array


def compute_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in `suffix_array`, capped at `depth`.

    Follows Kasai et al. (2001), in text order: if a suffix and its predecessor remain adjacent after dropping
    their common first byte, the LCP decreases by one. Bytes are therefore compared only once per chain of
    such suffixes, vectorized across all chains.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    text = np.frombuffer(data + b"\0", np.uint8)
    words = pack_uint64_words(data, depth + 1)
    positions = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    is_chained = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[: size - 1] == text[predecessor[:-1]]
    )
    chain_ends = np.flatnonzero(np.append(~is_chained, True))

    chain_lcp = np.zeros(len(chain_ends), np.int64)
    active = np.arange(len(chain_ends))
    left = chain_ends
    right = predecessor[chain_ends]
    for offset in range(0, depth, 8):
        diff_bits = (words[offset:][left] ^ words[offset:][right]).byteswap()
        chain_lcp[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        matching = np.flatnonzero(diff_bits == 0)
        active = active[matching]
        left = left[matching]
        right = right[matching]

    lengths = (
        np.repeat(chain_ends + chain_lcp, np.diff(chain_ends, prepend=-1)) - positions
    )
    return np.minimum(
        np.minimum(lengths, depth), size - np.maximum(positions, predecessor)
    )[suffix_array]
