"""Corpus pipeline that cleans, deduplicates, decontaminates and tokenizes raw documents."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import stages
from tillstream.llm.queries import read_corpus
from tillstream.llm.steps import WorkingTables, settle

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("near_duplicates", stages.keep_one_near_duplicate),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with WorkingTables(docs) as tables:
        for _, stage in cleaning_stages:
            docs = tables.write(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))
