"""Exact Jaccard self-join and near-duplicate clustering on word shingles, using parity sketches.

1. Deduplicate identical texts. Give each the join keys from `parity_sketch` and drop its most frequent spare keys.
2. Pick a *leader* for each key: the text with the highest total key frequency. A leader's *candidate group* holds
   all texts with a key that it leads. Similar texts share a key, and therefore a group; each text is in few groups.
3. Filter and verify pairs within each candidate group, emitting only enough edges to preserve connectivity.
4. Split large groups into pieces and replicate the leader to each. Only members left disconnected from the leader
   are then compared across pieces, so a large near-duplicate cluster takes linear work and no connection is lost.

`similar_pairs` is the full join: it shares the first two steps, then emits every edge with its intersection and
union sizes.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import map_rows, text_function
from tillstream.llm.parity_sketch import (
    KEYS_SCHEMA,
    SimilaritySettings,
    measured_links,
    sketch_keys,
    spanning_links,
)
from tillstream.llm.steps import (
    NARROW,
    WorkingTables,
    settle,
    unique_column_name,
    text_digest,
)
from tillstream.operators.graphs import connected_components
from tillstream.operators.keyed import (
    skew_safe_join,
    top_n_per_key,
    with_group_aggregates,
)

_PIECE_SHINGLES = 1 << 20
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_SCORED_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(["a", "b", "n_shared", "n_union"], pa.int64())
)


class SimilarityJoinResult(NamedTuple):
    """Similar pairs of distinct texts, and the mapping from input rows to those texts."""

    pairs: DataFrame
    members: DataFrame


def _sketch_distinct_texts(
    tables: WorkingTables, input_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per distinct text, with a `text_id`, its minimum row id and its join keys."""
    sketch_udf = text_function(
        functools.partial(sketch_keys, similarity=similarity), KEYS_SCHEMA
    )
    return tables.write(
        input_df.select("id", "digest", sketch_udf("text").alias("sketch"))
        .groupBy("digest")
        .agg(F.first("sketch").alias("sketch"), F.min("id").alias("first_id"))
        .selectExpr(
            "monotonically_increasing_id() AS text_id", "digest", "first_id", "sketch.*"
        )
    )


def _build_candidate_groups(tables: WorkingTables, sketches: DataFrame) -> DataFrame:
    """Return the `text_id`s in each (`leader`, `band`) candidate group, excluding the leader itself."""
    bands = sketches.selectExpr("text_id", "inline(bands)")
    postings = bands.selectExpr("text_id", "band", "spare", "explode(keys) AS key")
    shared_keys = tables.write(postings.groupBy("key").count().filter("count > 1"))
    # Prefix filter: similar sets share more than `spare` keys, so their rarest shared key survives in both prefixes.
    prefix_postings = tables.write(
        skew_safe_join(postings, shared_keys, ["key"], "inner")
        .groupBy("text_id", "band", "spare")
        .agg(
            F.expr("sort_array(collect_list(struct(count, key))).key AS keys"),
            F.sum("count").alias("typical"),
        )
        .filter("size(keys) > spare")
        .selectExpr(
            "text_id",
            "band",
            "typical",
            "explode(slice(keys, 1, size(keys) - spare)) AS key",
        )
    )
    leaders = prefix_postings.groupBy("key").agg(
        F.expr("max(struct(typical, text_id)).text_id AS leader")
    )
    leader_assignments = skew_safe_join(prefix_postings, leaders, ["key"], "inner")
    return tables.write_narrow(
        leader_assignments.filter("text_id != leader")
        .select("leader", "band", "text_id")
        .distinct()
    )


def _get_candidate_texts(
    tables: WorkingTables,
    candidate_groups: DataFrame,
    sketches: DataFrame,
    input_df: DataFrame,
) -> DataFrame:
    """Look up the `text` of every `text_id` that is a leader or member of a candidate group."""
    members = candidate_groups.selectExpr(
        "explode(array(leader, text_id)) AS text_id"
    ).distinct()
    candidate_digests = sketches.select("text_id", "digest").join(members, "text_id")
    texts = skew_safe_join(input_df, candidate_digests, ["digest"], "inner").selectExpr(
        "text_id", "binary(text) AS text"
    )
    return tables.write(texts.dropDuplicates(["text_id"]))


def _iter_tile_edges(
    members: Iterator[tuple], find: Callable, similarity: SimilaritySettings
) -> Iterator[tuple]:
    for (_, band), rows in itertools.groupby(members, itemgetter(0, 1)):
        _, _, turns, labels, text_ids, texts = zip(*rows)
        n_probes = sum(turn < 2 for turn in turns)
        for left, right, *sizes in find(
            texts, np.array(labels), n_probes, band, similarity
        ):
            yield text_ids[left], text_ids[right], *sizes


def _find_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    every: bool = False,
) -> DataFrame:
    """Find edges (`a`, `b`) within each `tile`. Members probe later ones in `turn` order; turn 2 never probes."""
    tiles = skew_safe_join(members, texts, ["text_id"], "inner").select(
        "tile", "band", "turn", "label", "text_id", "text"
    )
    sorted_df = tiles.repartition("tile").sortWithinPartitions(
        "tile", "band", "turn", "text_id"
    )
    find, schema = (
        (measured_links, _SCORED_EDGE_SCHEMA)
        if every
        else (spanning_links, _EDGE_SCHEMA)
    )
    return map_rows(
        sorted_df,
        functools.partial(_iter_tile_edges, find=find, similarity=similarity),
        schema,
    )


def _pieces(count_expr: str, piece_size: int) -> str:
    """Build a SQL expression for the number of pieces needed to hold `count_expr` sets of a band."""
    return f"ceil({count_expr} / greatest(1, least({piece_size}, shiftright({_PIECE_SHINGLES}L, band))))"


def _build_intra_piece_tiles(
    candidate_groups: DataFrame, piece_counts: DataFrame
) -> DataFrame:
    """Build one tile per piece of a candidate group, with the leader ordered first."""
    members = skew_safe_join(
        candidate_groups, piece_counts, ["leader", "band"], "inner"
    ).selectExpr(
        "leader",
        "band",
        "text_id",
        "1 AS turn",
        "pmod(xxhash64(text_id), pieces) AS piece",
    )
    leaders = piece_counts.selectExpr(
        "leader", "band", "leader", "0", "explode(sequence(0L, pieces - 1))"
    )
    return members.union(leaders).selectExpr(
        "xxhash64(leader, band, piece) AS tile", "text_id AS label", "*"
    )


def _build_cross_piece_tiles(members: DataFrame, piece_size: int) -> DataFrame:
    """Build tiles that compare members disconnected from their leader (`apart`) with every other group member."""
    group_cols = ["leader", "band"]
    piece_counts = members.groupBy(*group_cols).agg(
        F.expr(f"{_pieces('count_if(apart)', piece_size)} AS outer"),
        F.expr(f"{_pieces('count_if(NOT apart)', piece_size)} AS inner"),
    )
    piece_expr = "if(apart, pmod(xxhash64(text_id), outer), outer + pmod(xxhash64(text_id), inner))"
    return (
        skew_safe_join(members, piece_counts.filter("outer > 0"), group_cols, "inner")
        .selectExpr(
            "*",
            f"{piece_expr} AS piece",
            "explode(sequence(0L, outer - 1 + if(apart, inner, 0))) AS other",
        )
        .selectExpr(
            "*",
            "xxhash64(leader, band, least(piece, other), greatest(piece, other)) AS tile",
        )
        .withColumn("turn", F.expr("if(piece <= other, 1, 2)"))
    )


def _label_components(
    tables: WorkingTables,
    candidate_groups: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    piece_size: int,
) -> DataFrame:
    """Assign a connected component `label` to each `text_id` that has an edge."""
    piece_count = F.expr(_pieces("count(*)", piece_size)).alias("pieces")
    piece_counts = tables.write_narrow(
        candidate_groups.groupBy("leader", "band").agg(piece_count)
    )
    edges = tables.write(
        _find_edges(
            _build_intra_piece_tiles(candidate_groups, piece_counts), texts, similarity
        )
    )
    labels = tables.write_narrow(
        connected_components(edges, tables.write_narrow).toDF("text_id", "label")
    )
    if piece_counts.filter("pieces > 1").isEmpty():
        return labels

    members = skew_safe_join(
        candidate_groups,
        piece_counts.filter("pieces > 1").drop("pieces"),
        ["leader", "band"],
        "left_semi",
    )
    members = skew_safe_join(
        skew_safe_join(members, labels, ["text_id"]),
        labels.toDF("leader", "home"),
        ["leader"],
    ).selectExpr(
        "leader",
        "band",
        "text_id",
        "coalesce(label, text_id) AS label",
        "coalesce(label != home, true) AS apart",
    )
    if (members := tables.write_narrow(members)).filter("apart").isEmpty():
        return labels
    cross_piece_edges = tables.write(
        _find_edges(
            _build_cross_piece_tiles(members, 2 * piece_size), texts, similarity
        )
    )
    if cross_piece_edges.isEmpty():
        return labels
    return connected_components(
        cross_piece_edges.union(labels), tables.write_narrow
    ).toDF("text_id", "label")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_size: int = 256,
) -> DataFrame:
    """Return each row's id, `text_digest`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. Edges are verified on the exact shingle sets, with
    no false negatives. `piece_size` sets how many texts of a candidate group a task processes; it does not affect
    the result.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows are all returned.
    Rows with a null id take part in matching but never supply the minimum id; a component of only such rows has a
    null `component_id`. Other columns are not read.
    """
    input_df = docs.select(id_col, text_digest(F.col(text_col)), text_col).toDF(
        "id", "digest", "text"
    )
    with WorkingTables(docs) as tables:
        sketches = _sketch_distinct_texts(tables, input_df, similarity)
        candidate_groups = _build_candidate_groups(tables, sketches)
        labels = _label_components(
            tables,
            candidate_groups,
            _get_candidate_texts(tables, candidate_groups, sketches, input_df),
            similarity,
            piece_size,
        )

        labelled_df = sketches.join(labels, "text_id", "left").withColumn(
            "label", F.coalesce("label", "text_id")
        )
        components = with_group_aggregates(
            labelled_df, ["label"], F.min("first_id").alias("smallest")
        )
        result_df = skew_safe_join(
            input_df.drop("text"), components, ["digest"], "inner"
        ).select(
            F.col("id").alias(id_col),
            F.col("digest").alias("text_digest"),
            "n_shingles",
            F.expr("if(n_shingles = 0, id, smallest) AS component_id"),
        )
        return settle(tables.in_files(result_df, NARROW))


def similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_size: int = 256,
) -> SimilarityJoinResult:
    """Return each similar pair of distinct texts once. Exact duplicates are not expanded into pairs.

    A text is identified by its digest and minimum row id. `pairs` has `id_a`, `digest_a`, `id_b` and `digest_b`,
    with the lower identifier first, and the exact `n_shared` and `n_union`. `members` has each row's id,
    `text_digest` and `representative_id`. Large candidate groups are compared in tiles of two pieces, which bounds
    task size. The pair count still grows with the size of a near-duplicate cluster; `near_duplicate_groups` needs
    far fewer edges.

    Null and empty texts count as the same text, and texts without words are never paired. Duplicate rows all appear
    in `members`. A text found only in rows with a null id gets a null id, which sorts first. Other columns are not read.
    """
    input_df = docs.select(id_col, text_digest(F.col(text_col)), text_col).toDF(
        "id", "digest", "text"
    )
    with WorkingTables(docs) as tables:
        sketches = _sketch_distinct_texts(tables, input_df, similarity)
        candidate_groups = _build_candidate_groups(tables, sketches)
        identifiers = sketches.select("text_id", F.struct("first_id", "digest"))
        leaders = candidate_groups.select(
            "leader", "band", F.col("leader").alias("text_id")
        ).distinct()
        tiles = _build_cross_piece_tiles(
            candidate_groups.union(leaders).withColumn("apart", F.lit(True)), piece_size
        )
        # Texts in the same piece are compared only in that piece's diagonal tile.
        tiles = tiles.withColumn("label", F.expr("if(piece = other, text_id, piece)"))
        edges = _find_edges(
            tiles,
            _get_candidate_texts(tables, candidate_groups, sketches, input_df),
            similarity,
            every=True,
        )
        # Deduplicate edges: a pair can appear in several candidate groups, in either direction.
        edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "n_shared", "n_union"
        ).distinct()
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges,
                identifiers.toDF(endpoint, f"name_{endpoint}"),
                [endpoint],
                "inner",
            )
        low = F.least("name_a", "name_b")
        high = F.greatest("name_a", "name_b")
        pairs = edges.select(
            low["first_id"],
            low["digest"],
            high["first_id"],
            high["digest"],
            "n_shared",
            "n_union",
        )
        members = skew_safe_join(
            input_df.drop("text"),
            sketches.select("digest", "first_id"),
            ["digest"],
            "inner",
        )
        return SimilarityJoinResult(
            settle(
                pairs.toDF(
                    "id_a", "digest_a", "id_b", "digest_b", "n_shared", "n_union"
                )
            ),
            settle(
                tables.in_files(
                    members.toDF(id_col, "text_digest", "representative_id"), NARROW
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_groups` component, preserving all columns.

    Duplicate rows are reduced to one. Within a component, rows with different texts but the same id (including
    null) are kept or dropped together, as there is no tiebreaker.
    """
    components = near_duplicate_groups(docs, similarity, id_col, text_col)
    key_col = unique_column_name(docs, "_row")
    representatives = components.filter(
        F.col(id_col).eqNullSafe(F.col("component_id"))
    ).select(
        F.struct(F.col(id_col).alias("id"), F.col("text_digest").alias("digest")).alias(
            key_col
        )
    )
    keyed_df = docs.withColumn(
        key_col,
        F.struct(
            F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")
        ),
    )
    rank_col = unique_column_name(docs, "_rank")
    return (
        top_n_per_key(keyed_df, [key_col], [key_col], 1, rank_col)
        .join(representatives.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )
