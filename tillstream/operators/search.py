"""Keyword search: matching, BM25 relevance, facets and inverted index tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import evaluate_once
from tillstream.functions.text import bm25, inverse_document_frequency, tokens
from tillstream.operators.keyed import Order, skew_safe_join, top_n_per_key
from tillstream.operators.ordered import rank_within_groups
from tillstream.sources.scratch import materialize

SCORE_DECIMALS = 6


def relevance_order(*tiebreakers: str) -> Order:
    """Order by descending score, rounded so that floating-point noise cannot make pagination unstable."""
    return [F.round("score", SCORE_DECIMALS).desc(), *tiebreakers]


def match_text(docs: DataFrame, field: str, keyword: str) -> DataFrame:
    """Return the documents whose `field` shares at least one token with `keyword`."""
    return docs.filter(F.arrays_overlap(tokens(field), tokens(F.lit(keyword))))


def score_matches(
    docs: DataFrame, field: str, keyword: str, collection: str
) -> DataFrame:
    """Return the matching documents with a BM25 `score` based on per-collection statistics."""
    query_terms = F.array_distinct(tokens(F.lit(keyword)))
    tokenized = docs.withColumn("_tokens", evaluate_once(tokens(field)))
    tokenized = tokenized.withColumn(
        "_found", F.array_intersect(query_terms, "_tokens")
    )
    # Tokens are never empty, so an empty sentinel term counts all documents in the same pass as the query terms.
    collection_stats = (
        tokenized.filter("size(_tokens) > 0")
        .select(
            collection,
            F.size("_tokens").alias("length"),
            F.expr("explode(array_append(_found, '')) AS term"),
        )
        .groupBy(collection, "term")
        .agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length"))
        .groupBy(collection)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "documents"))).alias(
                "_documents"
            ),
            F.expr("max(if(term = '', mean_length, NULL))").alias("_mean_length"),
        )
    )

    def add_term_score(score: Column, term: Column) -> Column:
        idf = inverse_document_frequency(
            F.col("_documents")[term], F.col("_documents")[""]
        )
        term_frequency = F.size("_tokens") - F.size(F.array_remove("_tokens", term))
        return score + bm25(
            idf, term_frequency, F.size("_tokens"), F.col("_mean_length")
        )

    return skew_safe_join(
        tokenized.filter("size(_found) > 0"), collection_stats, [collection], "inner"
    ).select(
        *docs.columns, F.aggregate("_found", F.lit(0.0), add_term_score).alias("score")
    )


def get_top_hits(
    scored_docs: DataFrame, id_cols: Sequence[str], size: int
) -> DataFrame:
    """Return the top `size` hits with their `rank`, plus the `total` count and `max_score` over all hits."""
    hits = materialize(scored_docs)
    summary = hits.agg(
        F.struct(F.count("*").alias("total"), F.max("score").alias("max_score"))
    ).scalar()
    top_hits = top_n_per_key(hits, [], relevance_order(*id_cols), size)
    return (
        top_hits.withColumn("_summary", summary)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def paginate_hits(
    scored_docs: DataFrame, group_cols: Sequence[str], doc_id: str, page_size: int
) -> DataFrame:
    """Add each hit's 1-based `rank` and `page` within its group."""
    ranked = rank_within_groups(scored_docs, group_cols, relevance_order(doc_id))
    return ranked.withColumn("page", F.expr(f"(rank - 1) div {page_size} + 1"))


def terms_facet(
    docs: DataFrame,
    group_cols: Sequence[str],
    field: str,
    size: int,
    *metrics: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return the `size` most frequent non-null values of `field` per group, with `doc_count`, `rank` and metrics.

    `weight` optionally names a column holding the number of documents each row represents.
    """
    doc_count = F.count("*") if weight is None else F.sum(weight)
    counts = (
        docs.filter(F.isnotnull(field))
        .groupBy(*group_cols, field)
        .agg(doc_count.alias("doc_count"), *metrics)
    )
    return top_n_per_key(counts, group_cols, [F.desc("doc_count"), field], size)


def postings(
    docs: DataFrame, field: str, collection: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per document and distinct token, with its `ordinal`, `frequency` and the document `length`.

    Sorting a document's tokens makes duplicates adjacent, so they can be counted without a shuffle.
    """
    run_starts = "filter(sequence(0, size(tokens) - 1), at -> at = 0 OR tokens[at] != tokens[at - 1])"
    return (
        docs.select(
            collection,
            *passthrough_cols,
            evaluate_once(F.sort_array(tokens(field))).alias("tokens"),
        )
        .filter("size(tokens) > 0")
        .withColumn("starts", evaluate_once(F.expr(run_starts)))
        .select("*", F.posexplode("starts").alias("ordinal", "start"))
        .selectExpr(
            collection,
            "tokens[start] AS token",
            *passthrough_cols,
            "ordinal",
            "coalesce(get(starts, ordinal + 1), size(tokens)) - start AS frequency",
            "size(tokens) AS length",
        )
    )


def compute_term_statistics(postings_df: DataFrame, collection: str) -> DataFrame:
    """Aggregate postings into the counts and `idf` needed for scoring, per collection and token.

    Each document has exactly one posting with ordinal 0, so those rows give a collection's size and mean length.
    """
    term_stats = postings_df.groupBy(collection, "token").agg(
        F.count("*").alias("doc_count"), F.sum("frequency").alias("occurrences")
    )
    collection_stats = (
        postings_df.filter("ordinal = 0")
        .groupBy(collection)
        .agg(
            F.count("*").alias("collection_docs"), F.avg("length").alias("mean_length")
        )
    )
    idf = inverse_document_frequency(F.col("doc_count"), F.col("collection_docs"))
    return skew_safe_join(term_stats, collection_stats, [collection]).withColumn(
        "idf", idf
    )
