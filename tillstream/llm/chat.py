"""Format conversations for training and align loss masks using byte offsets.

Each conversation is rendered to a single string and tokenized once. Turn spans and token spans are both sorted,
so a binary search maps each turn to its tokens. A conversation starts with `<s>`, and each turn uses this template:

    [INST]role[/INST]text</s>

The four delimiters are special tokens. Roles and texts are escaped by doubling backslashes and inserting one after
the first character of any special token. This prevents turn injection and is fully reversible.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    SLICE_BYTES,
    map_rows,
    lengths_to_offsets,
    batch_by_size,
)
from tillstream.llm.bpe import ByteDecoder
from tillstream.llm.chunks import lazy_per_worker
from tillstream.llm.rank_encoder import RankEncoder
from tillstream.llm.steps import settle
from tillstream.llm.vocabulary import load_tokenizer, read_tokenizer_json
from tillstream.operators.keyed import skew_safe_join

BEGIN = "<s>"
ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"

_TURN_PATTERN = re.compile(
    f"{re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}",
    re.DOTALL,
)
_PIECE_METADATA_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "piece": pa.int32(),
    "whole": pa.bool_(),
    "n_turns": pa.int64(),
}
_PIECE_SCHEMA = pa.schema(
    _PIECE_METADATA_FIELDS
    | {
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_BINARY_PIECE_SCHEMA = pa.schema(
    _PIECE_METADATA_FIELDS | {"token_ids": pa.binary(), "loss_mask": pa.binary()}
)
_LAST_PART = (1 << 63) - 1


def unescape(text: str) -> str:
    """Reverse the escaping applied by `ChatFormat.escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def pack_tokens(ids: np.ndarray, mask: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize token ids as little-endian int32 and the mask as a bitmap, most significant bit first."""
    return ids.astype("<i4", copy=False).tobytes(), np.packbits(mask).tobytes()


def unpack_tokens(ids: bytes, mask: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the token ids and mask produced by `pack_tokens`."""
    return np.frombuffer(ids, "<i4"), np.unpackbits(
        np.frombuffer(mask, np.uint8), count=len(ids) // 4
    ).view(bool)


class RenderedTurns(NamedTuple):
    """Rendered text for a sequence of turns, with the UTF-8 byte ranges included in the loss."""

    text: str
    spans: list[tuple[int, int]]


class ChatFormat:
    """Chat template backed by a byte-level BPE tokenizer, with the delimiters registered as special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.tokenizer.add_special_tokens([BEGIN, ROLE_START, ROLE_END, TURN_END])
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        first_char_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        self._control = re.compile("|".join([r"\\", *first_char_patterns]))
        extended_json = self.tokenizer.to_str()
        self._encoder = RankEncoder(extended_json)
        self._token_bytes = ByteDecoder(extended_json).token_bytes.to_numpy(
            zero_copy_only=False
        )
        self._token_sizes = np.array(list(map(len, self._token_bytes)))

    def escape(self, text: str) -> str:
        """Escape backslashes and special tokens so that the result contains no special token."""
        return self._control.sub(r"\g<0>\\", text)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        add_bos: bool,
        loss_roles: Sequence[str],
        train_on_end: bool,
    ) -> RenderedTurns:
        """Apply the template to (role, text) pairs, prepending `BEGIN` if `add_bos` is set."""
        segments, spans = [BEGIN] * add_bos, []
        length = sum(map(len, segments))
        for role, text in turns:
            header = ROLE_START + self.escape(role) + ROLE_END
            body = self.escape(text) + TURN_END
            start = length + len(header.encode())
            length = start + len(body.encode())
            segments += header, body
            if role in loss_roles:
                spans.append(
                    (start, length if train_on_end else length - len(TURN_END))
                )
        return RenderedTurns("".join(segments), spans)

    def encode(
        self, conversations: Iterable[RenderedTurns]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids of each rendered text and a mask of the tokens that overlap a loss span."""
        for text, spans in conversations:
            ids = self._encoder(text)
            offsets, (starts, ends) = (
                lengths_to_offsets(self._token_sizes[ids]),
                np.reshape(spans, (-1, 2)).T,
            )
            mask = np.zeros(len(ids), bool)
            for start, end in zip(
                np.searchsorted(offsets[1:], starts, "right"),
                np.searchsorted(offsets[:-1], ends),
            ):
                mask[start:end] = True
            yield ids, mask

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids back to rendered text."""
        return b"".join(self._token_bytes[ids].tolist()).decode()

    def loss_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the unescaped text of each contiguous run of tokens included in the loss."""
        runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
        return [unescape(self.decode(ids[start:end])) for start, end in runs]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    loss_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_turns: int = 512,
    piece_chars: int = SLICE_BYTES,
    binary: bool = False,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as `formatted`, `token_ids` and `loss_mask`.

    The loss covers the texts of `loss_roles`, plus their end-of-turn tokens if `train_on_end` is set. A conversation
    normally produces one row, flagged `whole`. Very long ones are split: each range of `part_turns` turn numbers
    forms a `part` that can run in any task, and each `piece_chars` characters of a part form a `piece`. No token
    spans two turns, so concatenating a conversation's rows by part and piece gives exactly its full encoding.

    If `binary` is set, ids and mask are serialized with `pack_tokens` and `formatted` is omitted. Prefer this for
    storage: Parquet handles two values per row instead of two per token.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation. Other columns are not read.
    """
    get_chat_format = lazy_per_worker(ChatFormat, read_tokenizer_json(tokenizer_file))

    def render_pieces(
        sorted_rows: Iterator[tuple],
    ) -> Iterator[tuple[tuple, RenderedTurns]]:
        for (conv_id, part, first_part), rows in itertools.groupby(
            sorted_rows, itemgetter(0, 1, 2)
        ):
            batches = batch_by_size(
                (row[3:] for row in rows),
                lambda turn: sum(map(len, turn)) + 1,
                piece_chars,
            )
            for piece, (batch, next_batch) in enumerate(
                itertools.pairwise(itertools.chain(batches, [None]))
            ):
                add_bos = not piece and first_part in (None, part)
                is_whole = not (piece or next_batch) and first_part is None
                yield (
                    conv_id,
                    part,
                    piece,
                    is_whole,
                    len(batch),
                ), get_chat_format().render(batch, add_bos, loss_roles, train_on_end)

    def encode_pieces(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(
            render_pieces(sorted_rows), lambda piece: len(piece[1].text), SLICE_BYTES
        ):
            for (metadata, rendered), encoded in zip(
                batch, get_chat_format().encode([rendered for _, rendered in batch])
            ):
                yield (
                    (*metadata, *pack_tokens(*encoded))
                    if binary
                    else (*metadata, rendered.text, *encoded)
                )

    normalized_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(turn div {part_turns}, {_LAST_PART}) AS part",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    part_bounds = normalized_df.groupBy("conv_id").agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    sorted_df = (
        skew_safe_join(
            normalized_df,
            settle(part_bounds.filter("first_part < last_part")),
            ["conv_id"],
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .select("conv_id", "part", "first_part", "role", "text")
    )
    schema = _BINARY_PIECE_SCHEMA if binary else _PIECE_SCHEMA
    return map_rows(
        sorted_df, encode_pieces, schema, size=lambda row: memoryview(row[-2]).nbytes
    )
