"""Tokenization, relevance scoring and partition name sanitization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1, BM25_B = 1.2, 0.75


def tokens(text: Column | str) -> Column:
    """Tokenize lowercased text into single Han characters and runs of other alphanumerics. Null yields no tokens."""
    pattern = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def inverse_document_frequency(doc_freq: Column, doc_count: Column) -> Column:
    """Compute the IDF of a token that appears in `doc_freq` of `doc_count` documents. Always positive."""
    return F.ln(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25(
    idf: Column, term_freq: Column, doc_length: Column, avg_doc_length: Column
) -> Column:
    """Compute one token's contribution to a document's BM25 score. Lengths are measured in tokens."""
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_length / avg_doc_length)
    return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)


def safe_partition_name(name: Column) -> Column:
    """Return `name` if it is a safe partition directory name on any file system, otherwise its SHA-256 hash."""
    return F.when(name.rlike(r"\A[a-z0-9][a-z0-9_-]{0,62}\z"), name).otherwise(
        F.sha2(name, 256)
    )
