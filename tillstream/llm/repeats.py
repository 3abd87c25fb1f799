"""Exact substring deduplication: remove every long repeated string from a corpus, using one suffix array per shard.

A *window* is a string of `min_bytes` bytes. Its *anchor* is its minimizer, the fixed-length substring with the
lowest hash, so equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*.

1. Identical texts are full duplicates and are processed once. Texts are split into passages, and passages with a
   unique anchor are pruned because they cannot contain any other repeat.
2. The rest are partitioned into shards by anchor. Each shard finds its repeats with a suffix array and LCP array.
3. Hot anchors are salted across several shards. These shards emit their distinct windows as sorted runs, which
   are merged by binary search to find cross-shard repeats.

Partitioning by anchor keeps the work linear by avoiding an all-pairs comparison of shards.
"""

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillstream.llm.batches import (
    SLICE_BYTES,
    batch_function,
    to_byte_buffer,
    to_list_array,
    map_batches,
    mix64,
    batch_by_size,
    iter_rows,
    run_starts,
    to_struct_array,
    text_function,
)
from tillstream.llm.steps import (
    WorkingTables,
    settle,
    unique_column_name,
    text_digest,
    with_struct_fields,
)
from tillstream.llm.suffix_array import (
    compute_lcp_array,
    sort_suffixes,
    pack_uint64_words,
)
from tillstream.operators.keyed import skew_safe_join

_SHARD_BYTES = 1 << 17
_SCAN_WINDOWS = 1 << 15
_PASSAGE_WINDOWS = 1 << 10
_MERGE_WINDOWS = 50_000

_PASSAGES_TYPE = (
    "array<struct<anchor: bigint, start: int, windows: int, recurs: boolean>>"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "removed_spans": pa.list_(_SPAN_TYPE),
        "n_removed": pa.int64(),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "bucket": pa.int64(),
        "run": pa.binary(),
    }
)
# A distinct window in a shard and its location. `start` becomes `_REPORTED` once it is a known duplicate.
_WINDOW_DTYPE = np.dtype([("digest", "S16"), ("text_id", "<i8"), ("start", "<i4")])
_REPORTED = -1


def _compute_anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor position of each window, for at most `_SCAN_WINDOWS` windows."""
    hashes = mix64(pack_uint64_words(data)[: len(data) - 7])
    anchor_length = 8
    while 6 * anchor_length <= min_bytes:
        hashes = mix64(hashes[:-anchor_length]) + hashes[anchor_length:]
        anchor_length = 2 * anchor_length
    minima = mix64(hashes) << np.uint64(16) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - anchor_length + 1
    while step := min(n_covered, n_candidates - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    positions = minima.view(np.int64) & 0xFFFF
    return hashes.view(np.int64)[positions], positions


def _split_passages(texts: pa.Array, min_bytes: int) -> pa.Array:
    """Split each text into passages. `recurs` flags those whose anchor repeats within them, as in periodic text."""
    data, offsets = to_byte_buffer(texts)
    chunks = [np.empty((5, 0), np.int64)]
    for base in range(0, len(data) - min_bytes + 1, _SCAN_WINDOWS):
        anchors, positions = _compute_anchors(
            data[base : base + _SCAN_WINDOWS + min_bytes - 1].tobytes(), min_bytes
        )
        is_start = run_starts(anchors)
        is_start[::_PASSAGE_WINDOWS] = True
        text_bounds = np.concatenate((offsets, offsets - min_bytes + 1)) - base
        is_start[text_bounds[(text_bounds >= 0) & (text_bounds < len(is_start))]] = True
        local_starts = np.flatnonzero(is_start)
        n_windows = np.diff(local_starts, append=len(is_start))
        text_idx = np.searchsorted(offsets, base + local_starts, "right") - 1
        recurs = positions[local_starts] != positions[local_starts + n_windows - 1]
        passages = np.stack(
            (
                text_idx,
                anchors[local_starts],
                base + local_starts - offsets[text_idx],
                n_windows,
                recurs,
            )
        )
        chunks.append(
            passages[:, base + local_starts + min_bytes <= offsets[text_idx + 1]]
        )
    text_idx, anchors, starts, n_windows, recurs = np.concatenate(chunks, axis=1)
    passages = to_struct_array(
        anchor=anchors,
        start=starts.astype("i4"),
        windows=n_windows.astype("i4"),
        recurs=recurs > 0,
    )
    return to_list_array(passages, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per candidate passage, including the passage's bytes."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"].cast(pa.binary()))
        passages = batch["wanted"].flatten()
        parent_indices = batch["wanted"].value_parent_indices()
        for chunk_start in range(0, len(passages), 10_000):
            chunk, text_idx = passages.slice(chunk_start, 10_000), parent_indices.slice(
                chunk_start, 10_000
            )
            starts = offsets[text_idx.to_numpy()] + chunk.field("start").to_numpy()
            stops = starts + chunk.field("windows").to_numpy() + (min_bytes - 1)
            yield pa.record_batch(
                {name: chunk.field(name) for name in ("spread", "lot", "start")}
                | {name: batch[name].take(text_idx) for name in ("text_id", "copies")}
                | {
                    "passage": [
                        data[start:stop].tobytes()
                        for start, stop in zip(starts.tolist(), stops.tolist())
                    ]
                }
            )


def _build_result_batch(**columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _SEARCH_RESULT_SCHEMA
        ],
        _SEARCH_RESULT_SCHEMA,
    )


def _build_sorted_runs(windows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sort a shard's windows by digest and range-partition them into buckets that are merged independently."""
    windows = windows[np.argsort(windows["digest"])]
    bucket_ids = (
        np.ndarray(len(windows), ">u4", windows, strides=_WINDOW_DTYPE.itemsize).astype(
            np.int64
        )
        * buckets
        >> 32
    )
    starts = np.flatnonzero(run_starts(bucket_ids))
    return _build_result_batch(
        bucket=bucket_ids[starts],
        run=[run.tobytes() for run in np.split(windows, starts[1:])],
    )


def _search_shard(
    rows: list[tuple], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a shard, then sorted runs of the windows that may occur in other shards."""
    *metadata, passages = zip(*rows)
    is_salted, _, starts, text_ids, copies = map(np.array, metadata)
    encoded = pa.array(passages, pa.binary()).dictionary_encode()
    (data, offsets), passage_ids = (
        to_byte_buffer(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    data, lengths = data.tobytes(), np.diff(offsets)

    def expand_to_windows(values: np.ndarray) -> np.ndarray:
        run_lengths = np.column_stack(
            (lengths - min_bytes + 1, np.full(len(lengths), min_bytes - 1))
        )
        return np.repeat(
            np.column_stack((values, np.zeros_like(values))).ravel(),
            run_lengths.ravel(),
        )

    suffixes = sort_suffixes(data, min_bytes)
    group_ids = np.cumsum(compute_lcp_array(data, suffixes, min_bytes) < min_bytes)
    weights = expand_to_windows(
        np.minimum(np.bincount(passage_ids, copies), 2).astype(np.int8)
    )[suffixes]
    valid_idx = np.flatnonzero(weights)
    suffixes = suffixes[valid_idx]
    group_ids = group_ids[valid_idx]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.bincount(group_ids, weights[valid_idx])[group_ids] > 1

    repeat_starts, repeat_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    span_offsets = np.searchsorted(repeat_starts, offsets)
    spans = to_list_array(np.arange(len(repeat_starts)), span_offsets).take(
        encoded.indices
    )
    row_idx = spans.value_parent_indices().to_numpy()
    span_idx = spans.flatten().to_numpy()
    shift = starts - offsets[passage_ids]
    stops = repeat_ends[span_idx] + min_bytes - 1
    yield _build_result_batch(
        text_id=text_ids[row_idx],
        start=repeat_starts[span_idx] + shift[row_idx],
        stop=stops + shift[row_idx],
    )

    if is_salted.any():
        is_cross_shard = expand_to_windows(np.bincount(passage_ids, is_salted) > 0)[
            suffixes
        ]
        positions = suffixes[is_cross_shard & run_starts(group_ids)]
        row_idx = np.unique(passage_ids, return_index=True)[1][
            np.searchsorted(offsets, positions, "right") - 1
        ]
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["digest"] = [
            hashlib.blake2b(data[pos : pos + min_bytes]).digest()
            for pos in positions.tolist()
        ]
        windows["text_id"], windows["start"] = text_ids[row_idx], np.where(
            is_repeated[positions], _REPORTED, positions + shift[row_idx]
        )
        yield _build_sorted_runs(windows, buckets)


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    groups = (
        list(rows)
        for _, rows in itertools.groupby(iter_rows(batches), itemgetter(0, 1))
    )
    for shard in batch_by_size(
        groups, lambda rows: sum(len(row[-1]) for row in rows), _SHARD_BYTES
    ):
        yield from _search_shard(
            list(itertools.chain.from_iterable(shard)), min_bytes, buckets
        )


def _merge_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows found in multiple shards. Only one bucket's distinct windows are held in memory."""
    for _, rows in itertools.groupby(iter_rows(batches), itemgetter(0)):
        merged = np.empty(0, _WINDOW_DTYPE)
        for runs in batch_by_size((run for _, run in rows), len, _SHARD_BYTES):
            incoming = np.frombuffer(b"".join(runs), _WINDOW_DTYPE)
            incoming = incoming[np.argsort(incoming["digest"], kind="stable")]
            insert_positions = np.searchsorted(merged["digest"], incoming["digest"])
            merge_order = np.insert(
                np.arange(len(merged)),
                insert_positions,
                len(merged) + np.arange(len(incoming)),
            )
            merged = np.concatenate((merged, incoming)).take(merge_order)
            is_first = run_starts(merged["digest"])
            is_new_repeat = ~(is_first & np.append(is_first[1:], True)) & (
                merged["start"] != _REPORTED
            )
            starts = merged["start"][is_new_repeat].astype(np.int64)
            yield pa.record_batch(
                {
                    "text_id": merged["text_id"][is_new_repeat],
                    "start": starts,
                    "stop": starts + min_bytes,
                }
            )
            merged["start"][is_new_repeat] = _REPORTED
            merged = merged.compress(is_first)


def _select_candidate_passages(
    tables: WorkingTables, segmented_df: DataFrame, lot_size: int
) -> tuple[DataFrame, int]:
    """Return each text's candidate passages with their partition key (`lot`), and the number of salted windows."""
    passages_df = segmented_df.selectExpr("text_id", "inline(passages)")
    anchors_df = tables.write(
        passages_df.groupBy("anchor")
        .agg(F.count("*").alias("passages"), F.bool_or("recurs").alias("recurs"))
        .where("passages > 1 OR recurs")
        .selectExpr("anchor", f"ceil(passages / {lot_size}) AS lots")
    )
    salted_key = "xxhash64(anchor, pmod(xxhash64(text_id, start), lots))"
    candidates_df = tables.write(
        skew_safe_join(passages_df, anchors_df, ["anchor"], "inner")
        .groupBy("text_id")
        .agg(
            F.expr(
                f"collect_list(struct(lots > 1 AS spread, {salted_key} AS lot, start, windows)) AS wanted"
            ),
            F.expr("sum(if(lots > 1, windows, 0)) AS spread_windows"),
        )
        .join(segmented_df.drop("passages"), "text_id")
    )
    return candidates_df, candidates_df.agg(F.sum("spread_windows")).first()[0] or 0


def _find_repeated_spans(texts: DataFrame, min_bytes: int, lot_size: int) -> DataFrame:
    """Return the `digest` and repeated byte `spans` of each text that has repeats. Spans may overlap."""
    with WorkingTables(texts) as tables:
        split_passages_udf = text_function(
            functools.partial(_split_passages, min_bytes=min_bytes), _PASSAGES_TYPE
        )
        segmented_df = tables.write(
            texts.select(
                "digest",
                F.octet_length("text").alias("size"),
                split_passages_udf("text").alias("passages"),
            )
            .groupBy("digest", "size")
            .agg(F.first("passages").alias("passages"), F.count("*").alias("copies"))
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        candidates_df, n_salted_windows = _select_candidate_passages(
            tables, segmented_df, lot_size
        )
        passages_df = map_batches(
            texts.dropDuplicates(["digest"])
            .join(candidates_df, "digest")
            .select("text_id", "copies", "text", "wanted"),
            functools.partial(_extract_passages, min_bytes=min_bytes),
            "spread boolean, lot bigint, start int, text_id bigint, copies bigint, passage binary",
        )
        buckets = math.ceil(n_salted_windows / _MERGE_WINDOWS)
        shard_results_df = tables.write(
            map_batches(
                passages_df.repartition("lot").sortWithinPartitions("spread", "lot"),
                functools.partial(_search_shards, min_bytes=min_bytes, buckets=buckets),
                from_arrow_schema(_SEARCH_RESULT_SCHEMA),
            )
        )
        runs_df = shard_results_df.where("run IS NOT NULL").select("bucket", "run")
        cross_shard_df = map_batches(
            runs_df.repartition("bucket").sortWithinPartitions("bucket"),
            functools.partial(_merge_runs, min_bytes=min_bytes),
            "text_id bigint, start bigint, stop bigint",
        )
        return settle(
            cross_shard_df.union(
                shard_results_df.where("text_id IS NOT NULL").select(
                    cross_shard_df.columns
                )
            )
            .union(segmented_df.where("copies > 1").selectExpr("text_id", "0", "size"))
            .groupBy("text_id")
            .agg(F.expr("flatten(collect_list(array(start, stop))) AS spans"))
            .join(segmented_df, "text_id")
            .select("digest", "spans")
        )


def _remove_spans(text: bytes | None, spans) -> dict:
    """Merge overlapping spans and remove them from the text."""
    if text is None:
        return {"removed_spans": [], "n_removed": 0}
    starts, stops = np.sort(np.reshape(spans, (-1, 2)), axis=0).T
    has_gap = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    )
    fragments = [
        text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
    ]
    return {
        "removed_spans": list(zip(starts, stops)),
        "n_removed": sum(stops) - sum(starts),
        "kept_bytes": b"".join(fragments),
        "kept_text": "".join(
            fragment.decode(errors="ignore") for fragment in fragments
        ),
    }


def _remove_spans_batched(marked: pa.StructArray) -> Iterator[pa.Array]:
    for rows in batch_by_size(
        iter_rows([pa.RecordBatch.from_struct_array(marked)]),
        lambda row: len(row[0] or ""),
        SLICE_BYTES,
    ):
        yield pa.array([_remove_spans(*row) for row in rows], _DEDUP_RESULT_TYPE)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, text_col: str = "text", lot_size: int = 256
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Matches may overlap or occur in the same text, but never span texts. All occurrences are removed, including the
    first. `lot_size` is the target number of passages per anchor in a shard; it does not affect the result.

    Returns every row, adding `removed_spans` (maximal byte ranges), `n_removed`, `kept_bytes` and `kept_text`,
    which also omits characters split by a span boundary. Existing columns with these names are replaced.
    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows count as
    repeats of each other. Only the text is compared; other columns are ignored.
    """
    if not (8 <= min_bytes <= 2048 and 1 <= lot_size <= 256):
        raise ValueError("min_bytes must be 8 to 2048 and lot_size 1 to 256")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.where(F.octet_length(text) >= min_bytes).select(
        text_digest(text).alias("digest"), text.alias("text")
    )
    digest_col = unique_column_name(docs, "_digest")
    spans_col = unique_column_name(docs, "_spans")
    spans_df = _find_repeated_spans(texts, min_bytes, lot_size).toDF(
        digest_col, spans_col
    )

    remove_spans_udf = batch_function(
        _remove_spans_batched, from_arrow_type(_DEDUP_RESULT_TYPE)
    )
    udf_input = F.struct(
        F.when(F.isnotnull(spans_col), text.cast("binary")).alias("text"),
        F.col(spans_col).alias("spans"),
    )
    result_df = with_struct_fields(
        docs.withColumn(digest_col, text_digest(text)).join(
            spans_df, digest_col, "left"
        ),
        remove_spans_udf(udf_input),
    )
    fallback_cols = {
        "kept_bytes": F.coalesce("kept_bytes", text.cast("binary")),
        "kept_text": F.coalesce("kept_text", text),
    }
    return result_df.withColumns(fallback_cols).drop(digest_col, spans_col)
