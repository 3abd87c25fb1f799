"""Pipeline stages that apply the corpus operators' results to the documents. Each takes (spark, docs, data_dir).

Every stage except `tokenize` preserves its input columns. See each operator's docstring for how it handles nulls,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.parity_sketch import SimilaritySettings
from tillstream.llm.quality import clean_lines
from tillstream.llm.queries import read_corpus
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.vocabulary import BYTE_BPE, tokenizer_path


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so that an operator's output columns cannot overwrite them."""
    other_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*other_cols).alias("others"))


def _unpack_with_text(df: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """Restore the packed columns, updating `text` and `n_chars` from `text_col`."""
    overrides = {"text": F.col(text_col), "n_chars": F.length(text_col).cast("bigint")}
    return df.select(
        [overrides.get(name, F.col("others")[name]).alias(name) for name in columns]
    )


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return _unpack_with_text(
        clean_lines(_pack_columns(docs)).filter("kept"), "clean_text", docs.columns
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% Jaccard similarity on five-word shingles."""
    return drop_near_duplicates(docs, SimilaritySettings(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and drop documents that become blank as a result."""
    deduped_df = remove_repeats(_pack_columns(docs), min_bytes=200)
    return _unpack_with_text(
        deduped_df.filter((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S")),
        "kept_text",
        docs.columns,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids and flag whether they round-trip to the original text."""
    encoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), tokenizer_path(BYTE_BPE)
    )
    return encoded_df.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded_text = coalesce(text, '') AS round_trip",
    )
