"""Batch and streaming readers for the input tables: Parquet, or JSON Lines if the path ends in `.json`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import INPUT_TABLES, to_ddl

BATCH_BYTES_SETTING = "spark.tillstream.maxBytesPerBatch"
_BATCH_BYTES_PER_CORE = 64 << 20


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under `data_dir`, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(spark, get_table_path(data_dir, table), table)


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the existing files at `path` using the schema of `table`."""
    df = spark.read.load(
        path, _infer_file_format(path), to_ddl(INPUT_TABLES[table]), mode="FAILFAST"
    )
    return _with_row_position(df, table)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch: `spark.tillstream.maxBytesPerBatch`, or 64 MB per core."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def stream_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream existing and new files at `path` using the schema of `table`."""
    # The file source requires a directory or a glob. Turning the path into a glob also supports a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), mode="FAILFAST"
    )
    df = reader.load(
        f"{parent}{slash}{{{name}}}",
        _infer_file_format(path),
        to_ddl(INPUT_TABLES[table]),
    )
    return _with_row_position(df, table)


def _infer_file_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith(".json") else "parquet"


def _with_row_position(df: DataFrame, table: str) -> DataFrame:
    """Default a null `row_pos` to 0, since only CDC messages populate it."""
    if "row_pos" not in INPUT_TABLES[table]:
        return df
    return df.withColumn("row_pos", F.expr("coalesce(row_pos, 0)"))
