"""Batch text encoding with the `tokenizers` library, encoding each distinct word only once where that is safe."""

import codecs
import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstream.llm.batches import (
    ID_LIST_TYPE,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    batch_by_size,
    values_of,
)
from tillstream.llm.chunks import ChunkEncoder, is_single_chunk
from tillstream.llm.vocabulary import BYTE_TO_UNICODE, load_tokenizer

# Pipeline of lowercasing tokenizers with an end-of-word suffix. Their tokens never cross a chunk boundary.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches chunks that the pipeline keeps as a single word, unchanged apart from byte-level encoding.
_PLAIN_WORD_PATTERN = "^ ?[a-zß-öø-ÿ]+$"
_BYTE_TO_CHAR_TABLE = (
    bytes(range(256)).decode("latin-1").translate(BYTE_TO_UNICODE | {ord(" "): " "})
)
# UTF-8 lead bytes of the combining accents.
_ACCENT_BYTES = [b"\xcc", b"\xcd"]
_FOLD_ASCII = bytes(range(256)).lower().replace(b"\n", b" ")


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = batch_by_size(values_of(texts), lambda text: len(text) + 50, 1 << 16)
    encodings = (
        enc
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _fold_case_and_newlines(data: np.ndarray) -> bytearray:
    """Lowercase ASCII and Latin-1 letters in a UTF-8 buffer and replace newlines with spaces."""
    folded = bytearray(data).translate(_FOLD_ASCII)
    trail_idx = np.flatnonzero(data[:-1] == 0xC3) + 1
    np.frombuffer(folded, np.uint8)[
        trail_idx[(data[trail_idx] < 0x9F) & (data[trail_idx] != 0x97)]
    ] += 0x20
    return folded


class _EndOfWordEncoder:
    """Chunk-level encoder for lowercasing end-of-word tokenizers. Produces the same ids as encoding full texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        added_tokens = [
            token.content.lower().encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # The tokenizer matches added tokens and composes accents before case folding, so these cannot be folded early.
        self._unfoldable = [*added_tokens, *_ACCENT_BYTES]
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._by_chunk = ChunkEncoder(self._encode_chunks)

    def _encode_plain(self, chunks: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the BPE model, skipping normalization and pre-tokenization."""
        byte_level_text, _ = codecs.charmap_decode(
            " ".join(values_of(chunks)).encode(), "strict", _BYTE_TO_CHAR_TABLE
        )
        (encoding,) = self._merger.encode_batch_fast(
            [byte_level_text.split()], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.int32)
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN))
        encoded = [
            _encode_full_texts(self._tokenizer, chunks.filter(~is_plain)),
            self._encode_plain(chunks.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.where(
                is_plain, len(encoded[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # Fold case and newlines first to reduce the number of distinct chunks.
        data, offsets = to_byte_buffer(texts)
        folded = _fold_case_and_newlines(data)
        skip_folding = any(marker in folded for marker in self._unfoldable)
        return self._by_chunk(
            texts if skip_folding else to_binary_array(folded, offsets)
        )


def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids from a tokenizer's JSON definition, adding no special tokens."""
    config = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    can_encode_by_word = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix")
        and all(is_single_chunk(token["content"]) for token in config["added_tokens"])
    )
    return (
        _EndOfWordEncoder(tokenizer)
        if can_encode_by_word
        else partial(_encode_full_texts, tokenizer)
    )
