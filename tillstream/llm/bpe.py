"""Byte-level BPE encoding by traversing a trie of distinct words, and the matching decoder.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix. Storing one *last token*
per trie node therefore describes every encoding, and a common prefix is encoded only once. A node's last token is
the unique token that ends there and that BPE would not merge with the last token of the node where it starts
(Berglund and van der Merwe, 2023).
"""

import functools
import json
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.batches import (
    ID_LIST_TYPE,
    SLICE_BYTES,
    batch_function,
    to_byte_buffer,
    lengths_to_offsets,
    batch_by_size,
    slice_by_size,
    to_struct_array,
    text_function,
    values_of,
)
from tillstream.llm.chunks import (
    CHUNK_SLICE_BYTES,
    ChunkEncoder,
    is_single_chunk,
    lazy_per_worker,
)
from tillstream.llm.steps import with_struct_fields
from tillstream.llm.vocabulary import UNICODE_TO_BYTE, read_tokenizer_json

# Word-splitting pattern of the byte-level pre-tokenizer.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_TRIE_BYTES = 1 << 17


def parse_byte_level_config(definition: str) -> dict:
    """Parse a tokenizer's JSON definition. Raises if it is not plain byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
        or not all(
            is_single_chunk(token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError("the tokenizer must be plain byte-level BPE")
    return config


def _build_trie(words: Iterable[str]) -> dict:
    """Build a nested-dict trie keyed by byte. A single-word subtree collapses to that word; "" marks end of word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) != word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1 : depth + 2]: child}
            node, depth = child, depth + 1
    return root


def _backtrack_token_ids(path: list[tuple]) -> list[int]:
    """Reconstruct the token ids of a trie path by backtracking through its nodes' last tokens."""
    token_ids, start = [], len(path) - 1
    while start:
        token_id, start, _ = path[start]
        token_ids.append(token_id)
    return token_ids[::-1]


class TrieEncoder:
    """Trie-based BPE encoder. Words and tokens are strings with one character per byte."""

    def __init__(self, definition: str):
        config = parse_byte_level_config(definition)
        vocab = config["model"]["vocab"]
        self._added = {
            token["content"]: (token["id"],) for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._tokens = {
            token.translate(UNICODE_TO_BYTE): token_id
            for token, token_id in vocab.items()
            if len(token) == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(self._tokens.values(), (-1, None, None))
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            (left, right), token = (vocab[part] for part in pair), "".join(pair)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[vocab[token]] = (rank, left, right)
                self._tokens[token.translate(UNICODE_TO_BYTE)] = vocab[token]
        self._beginnings = {
            token[:length]
            for token in self._tokens
            for length in range(1, len(token) + 1)
        }
        self._may_follow = functools.lru_cache(1 << 17)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the tokens' boundary takes priority, by undoing their merges in reverse order."""
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie with the right token.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids in a single depth-first traversal of the word trie."""
        token_to_id = self._tokens
        token_prefixes = self._beginnings
        may_follow = self._may_follow
        # Each path entry holds the node's last token id, that token's start depth, and the node's longest
        # suffix that is a prefix of some token.
        path, encoded = [(None, 0, "")], {}
        stack = [(0, *branch) for branch in _build_trie(words).items()]
        while stack:
            parent_depth, edge, child = stack.pop()
            del path[parent_depth + 1 :]
            is_leaf = isinstance(child, str)
            suffix = path[-1][2]
            for depth, byte in enumerate(
                child[parent_depth:] if is_leaf else edge, parent_depth + 1
            ):
                suffix += byte
                while suffix not in token_prefixes:
                    suffix = suffix[1:]
                for start in range(depth - len(suffix), depth):
                    token_id = token_to_id.get(suffix[start - depth :])
                    if token_id is not None and (
                        not start or may_follow(path[start][0], token_id)
                    ):
                        break
                path.append((token_id, start, suffix))
            if is_leaf:
                encoded[child] = _backtrack_token_ids(path)
            else:
                stack += [(parent_depth + 1, *branch) for branch in child.items()]
        return encoded

    def _words(self, chunk: str) -> Iterator[str | tuple[int]]:
        """Pre-tokenize a chunk, yielding words as strings and added tokens as single-id tuples."""
        for i, segment in enumerate(self._split_added(chunk)):
            if i % 2:
                yield self._added[segment]
            elif segment.isascii():
                yield from WORD_PATTERN.findall(segment)
            else:
                # Letter classification depends on the Unicode version, so defer to the library's pre-tokenizer.
                yield from (
                    word.translate(UNICODE_TO_BYTE)
                    for word, _ in self._split_words(segment)
                )

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each text chunk as a list of token ids."""
        chunk_words = [tuple(self._words(chunk)) for chunk in values_of(chunks)]
        distinct_words, encoded = {
            word for words in chunk_words for word in words if isinstance(word, str)
        }, {}
        for words in batch_by_size(sorted(distinct_words), len, _TRIE_BYTES):
            encoded |= self.encode_words(words)
        return pa.array(
            [
                [token_id for word in words for token_id in encoded.get(word, word)]
                for words in chunk_words
            ],
            ID_LIST_TYPE,
        )


def text_encoder(definition: str) -> ChunkEncoder:
    """Create a callable that encodes texts as token ids, given a tokenizer's JSON definition."""
    return ChunkEncoder(TrieEncoder(definition).encode_chunks)


class ByteDecoder:
    """Decodes token id lists to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, definition: str):
        config = parse_byte_level_config(definition)
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(UNICODE_TO_BYTE).encode(
                    "latin-1"
                )
        self._unknown = max(id_to_bytes) + 1
        self.token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        token_ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), self._unknown
        )
        data, offsets = to_byte_buffer(self.token_bytes.take(token_ids))
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        ].tolist()
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(bounds, bounds[1:])
            ],
            pa.string(),
        )


def slice_id_lists(id_lists: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split an array of token id lists into size-bounded slices."""
    return slice_by_size(
        id_lists, id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
    )


def bpe_encode(text: Column | str, tokenizer_file: str) -> Column:
    """Encode text as token ids; null gives an empty array. Added tokens found in the text map to their own ids."""
    definition = read_tokenizer_json(tokenizer_file)
    parse_byte_level_config(definition)
    get_encoder = lazy_per_worker(text_encoder, definition)
    return text_function(
        lambda texts: get_encoder()(texts), "array<int>", CHUNK_SLICE_BYTES
    )(text)


def bpe_decode(token_ids: Column | str, tokenizer_file: str) -> Column:
    """Decode an `array<int>` of token ids to text, including special tokens; null gives an empty string."""
    get_decoder = lazy_per_worker(ByteDecoder, read_tokenizer_json(tokenizer_file))
    return batch_function(
        lambda id_lists: map(get_decoder(), slice_id_lists(id_lists)), "string"
    )(token_ids)


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add the `token_ids` of each full text, matching the output of the `tokenizers` library, without a shuffle.

    Null and empty texts give an empty array, and duplicate rows get identical ids. An existing `token_ids`
    column is replaced; other columns pass through unchanged.
    """
    return docs.withColumn("token_ids", bpe_encode(text_col, tokenizer_file))


def decode_texts(
    df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded_text`. Null arrays decode to an empty string; null and unknown ids are skipped."""
    return df.withColumn(
        "decoded_text", bpe_decode(df[ids_col].cast("array<int>"), tokenizer_file)
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Fuse `encode_texts` and `decode_texts` into a single UDF, using one Python worker per task instead of two."""
    definition = read_tokenizer_json(tokenizer_file)
    parse_byte_level_config(definition)
    get_encoder = lazy_per_worker(text_encoder, definition)
    get_decoder = lazy_per_worker(ByteDecoder, definition)

    def round_trip(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            token_ids=(token_ids := get_encoder()(texts)),
            decoded_text=get_decoder()(token_ids),
        )

    return with_struct_fields(
        docs,
        text_function(round_trip, "token_ids array<int>, decoded_text string")(
            text_col
        ),
    )
