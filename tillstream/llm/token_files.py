"""Tokenize a corpus into compressed token files and read them back.

The files store the token ids of all documents as a single stream, ordered by document id. The stream is split into
*frames* of whole documents, and each frame into blocks encoded by `range_coder`. Frames are stored as rows of
uncompressed Parquet files, so Spark can commit, split and read them on any file system:

    part int, offset bigint     the file number and the frame's token offset within that file
    doc_ids, lengths            the frame's document ids and their token counts
    blocks array<binary>        the encoded token ids
"""

import functools
import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    batch_by_size,
    slice_by_size,
)
from tillstream.llm.chunks import CHUNK_SLICE_BYTES, lazy_per_worker
from tillstream.llm.library_encoder import library_encoder
from tillstream.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from tillstream.llm.steps import settle
from tillstream.llm.vocabulary import read_tokenizer_json

FRAME_IDS = 32 * BLOCK_IDS
# Number of blocks per vectorized batch. Higher values reduce the time per token but use more memory.
_CODING_LANES, _DECODING_LANES = 1024, 1536
_FRAME_SCHEMA = (
    "offset bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)


def _tokenize_into_frames(
    batches: Iterator[pa.RecordBatch], encoder: Callable, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one record batch of `doc_id` and `ids` per frame."""
    for batch in batches:
        for docs in slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), CHUNK_SLICE_BYTES
        ):
            encoded = encoder(docs["text"].cast(pa.string()))
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
            ).view(np.uint32)
            tokenized = pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "ids": to_list_array(ids, lengths_to_offsets(lengths + 1)),
                }
            )
            yield from slice_by_size(tokenized, lengths, FRAME_IDS)


def _encode_frames(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    offset = 0
    for frame_batch in batch_by_size(
        frames,
        lambda frame: len(frame["ids"].flatten()) + BLOCK_IDS,
        _CODING_LANES * BLOCK_IDS,
    ):
        streams = [frame["ids"].flatten().to_numpy() for frame in frame_batch]
        blocks = [
            np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS)) for ids in streams
        ]
        encoded_blocks = pa.array(
            encode_blocks(list(itertools.chain.from_iterable(blocks))), pa.binary()
        )
        token_offsets = offset + lengths_to_offsets(list(map(len, streams)))
        doc_offsets = lengths_to_offsets(list(map(len, frame_batch)))
        lengths = pa.concat_arrays(
            [frame["ids"].value_lengths() for frame in frame_batch]
        ).cast(pa.int64())
        yield pa.record_batch(
            {
                "offset": token_offsets[:-1],
                "doc_ids": to_list_array(
                    pa.concat_arrays([frame["doc_id"] for frame in frame_batch]),
                    doc_offsets,
                ),
                "lengths": to_list_array(lengths, doc_offsets),
                "blocks": to_list_array(
                    encoded_blocks, lengths_to_offsets(list(map(len, blocks)))
                ),
            }
        )
        offset = token_offsets[-1]


def _decode_frames(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    frames = (frame for batch in batches for frame in batch.to_struct_array())
    for frame_batch in batch_by_size(
        frames, lambda frame: len(frame["blocks"]), _DECODING_LANES
    ):
        blocks = iter(
            decode_blocks(
                [block for frame in frame_batch for block in frame["blocks"].as_py()]
            )
        )
        for frame in frame_batch:
            ids = np.concatenate(
                list(itertools.islice(blocks, len(frame["blocks"])))
            ).view(np.int32)
            offsets = lengths_to_offsets(frame["lengths"].values)
            columns = {
                "doc_id": frame["doc_ids"].values,
                "start": frame["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in itertools.pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text with the `tokenizers` library, append `end_id`, and write the ids to a new `path`.

    A single range shuffle sorts the documents by integer id. Null ids come first and ties are ordered by a hash
    of the text; duplicate rows are all written. A null text is treated as empty and produces only `end_id`.
    Other columns are not read. Empty input produces files with no frames.
    """
    get_encoder = lazy_per_worker(library_encoder, read_tokenizer_json(tokenizer_file))
    df = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    # The last two keys spread a skewed id across partitions; `origin` is only a tiebreaker for duplicate rows.
    sort_keys = ["doc_id", "text_hash", "origin"]
    df = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    frames = map_batches(
        sorted_docs,
        lambda batches: _encode_frames(
            _tokenize_into_frames(batches, get_encoder(), end_id)
        ),
        _FRAME_SCHEMA,
    )
    frames.withColumn("part", F.spark_partition_id()).write.option(
        "parquet.block.size", 8 << 20
    ).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` and `ids`.

    A corrupt block raises an error. If `with_ids` is false, every block is still decoded and validated, but the
    `ids` column is omitted.
    """
    frames = spark.read.schema(f"{_FRAME_SCHEMA}, part int").parquet(path)
    # One row per file, so this window is small.
    preceding_files = (
        Window.partitionBy(F.lit(0))
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = (
        frames.groupBy("part")
        .agg(
            F.expr(
                "max(offset + aggregate(lengths, 0L, (total, n) -> total + n)) AS n_ids"
            )
        )
        .select(
            "part", F.zeroifnull(F.sum("n_ids").over(preceding_files)).alias("earlier")
        )
    )
    # Materialize the offsets so Spark knows they are small enough to broadcast and avoids shuffling the frames.
    frames_with_start = frames.join(settle(file_offsets), "part").selectExpr(
        "earlier + offset AS start", "doc_ids", "lengths", "blocks"
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return map_batches(
        frames_with_start, functools.partial(_decode_frames, with_ids=with_ids), schema
    )
