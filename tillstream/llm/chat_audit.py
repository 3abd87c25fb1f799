"""Decode formatted conversations to verify that their tokens and loss masks match the input."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.batches import map_rows
from tillstream.llm.chat import (
    ChatFormat,
    format_conversations,
    parse_turns,
    unpack_tokens,
)
from tillstream.llm.chunks import lazy_per_worker
from tillstream.llm.steps import settle
from tillstream.llm.vocabulary import read_tokenizer_json
from tillstream.session import configured

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def _digest(chat_format: ChatFormat, pieces: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, ids, mask in pieces:
        if isinstance(ids, bytes):
            ids, mask = unpack_tokens(ids, mask)
        formatted = chat_format.decode(ids)
        loss_text = "".join(chat_format.loss_texts(ids, mask))
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_tokens += len(ids)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )


def conversation_digests(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Compute digests of each conversation's turns and loss text, using only its token ids and masks.

    SHA-256 is sequential, so the pieces of a very long conversation are streamed through a single task.
    """
    get_chat_format = lazy_per_worker(ChatFormat, read_tokenizer_json(tokenizer_file))

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, *_digest(get_chat_format(), pieces))
            for conv_id, pieces in itertools.groupby(rows, itemgetter(0))
        )

    split_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    whole_digests, split_digests = (
        map_rows(
            df.select("conv_id", "token_ids", "loss_mask"),
            compute_digests,
            _DIGEST_SCHEMA,
        )
        for df in (formatted_df.filter("whole"), split_df)
    )
    return whole_digests.union(split_digests)


def audit_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations, write their ids and masks to shared storage, and compute digests of the stored data."""
    formatted_df = format_conversations(turns, tokenizer_file, binary=True)
    # Token ids are not repetitive enough for Snappy, but zstd's entropy coding exploits their skewed distribution.
    with configured(
        turns.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        stored_df = settle(formatted_df)
    return conversation_digests(stored_df, tokenizer_file)
