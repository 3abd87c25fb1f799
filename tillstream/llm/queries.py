"""Predefined queries that apply each corpus operator to a full table and return a compact summary of its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.jaccard_join import near_duplicate_groups
from tillstream.llm.language_id import identify_languages, train_language_models
from tillstream.llm.parity_sketch import SimilaritySettings
from tillstream.llm.quality import clean_lines
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.sharding import assign_shards
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    mentions_spam,
)
from tillstream.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_path
from tillstream.sources.inputs import get_table_path
from tillstream.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and summarize what remains of each document."""
    return remove_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as compressed token files, then read them back and return each document's location."""
    path = output_path or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), path, tokenizer_path(WORD_BPE), END_OF_DOCUMENT
    )
    return read_token_files(spark, path, with_ids=False)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilaritySettings(words=3, percent=90)
    ).drop("text_digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, based on explicit rules or the spam rate of its template."""
    classified_df = classify_urls(
        read_corpus(spark, data_dir, "pages"), mentions_spam(F.col("html")), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained on the two thirds that are not held out."""
    docs_df = read_corpus(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    predictions_df = identify_languages(
        docs_df, train_language_models(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and of the text decoded from them."""
    return bpe.encode_and_decode(
        read_corpus(spark, data_dir), tokenizer_path(BYTE_BPE)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(read_corpus(spark, data_dir), n_shards=8).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the minimum word-level edit distance."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "array_min(matches.distance) AS distance",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes line-level quality filtering, along with the underlying metrics."""
    return clean_lines(read_corpus(spark, data_dir).select("doc_id", "text")).drop(
        "text", "clean_text"
    )
