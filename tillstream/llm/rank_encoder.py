"""Byte-level BPE encoding of one whole text at a time with `tiktoken`, which is fast without a word cache."""

import functools

import numpy as np
import pyarrow as pa
import tiktoken

from tillstream.llm.bpe import WORD_PATTERN, parse_byte_level_config, text_encoder
from tillstream.llm.chunks import ChunkEncoder
from tillstream.llm.vocabulary import UNICODE_TO_BYTE

_LONG_WORD_BLOCK_SIZE = 4096


def _ids_match_merge_order(vocab: dict[str, int], merges: list) -> bool:
    """Return whether the merges produce all multi-byte tokens in id order, so ids can be used as merge ranks."""
    merged_ids = [vocab.get("".join(merge).replace(" ", "")) for merge in merges]
    return merged_ids == sorted(
        token_id for token, token_id in vocab.items() if len(token) > 1
    )


def _may_have_long_word(text: str) -> bool:
    """Return whether any block has no spaces or is all whitespace. A word two blocks long always covers a block."""
    blocks = (
        text[end - _LONG_WORD_BLOCK_SIZE : end]
        for end in range(_LONG_WORD_BLOCK_SIZE, len(text) + 1, _LONG_WORD_BLOCK_SIZE)
    )
    return any(" " not in block or block.isspace() for block in blocks)


class RankEncoder:
    """Encodes text into token ids using a JSON tokenizer definition. Added tokens in the text map to their own ids.

    Pre-tokenization uses the Unicode tables of `tiktoken`. Its regex engine fails on very long words, and it
    requires merge order to match id order; both cases fall back to the linear-time trie encoder in `bpe`.
    """

    def __init__(self, tokenizer_json: str):
        config = parse_byte_level_config(tokenizer_json)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._definition = tokenizer_json
        self._by_rank = None
        if _ids_match_merge_order(vocab, config["model"]["merges"]):
            ranks = {
                token.translate(UNICODE_TO_BYTE).encode("latin-1"): token_id
                for token, token_id in vocab.items()
            }
            self._by_rank = tiktoken.Encoding(
                "",
                pat_str=WORD_PATTERN.pattern,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )

    @functools.cached_property
    def _by_trie(self) -> ChunkEncoder:
        return text_encoder(self._definition)

    def __call__(self, text: str) -> np.ndarray:
        if self._by_rank is None or _may_have_long_word(text):
            return self._by_trie(pa.array([text])).flatten().to_numpy()
        return self._by_rank.encode_to_numpy(text, allowed_special="all").view(np.int32)
