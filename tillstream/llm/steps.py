"""Spark utilities shared by the corpus operators: temporary tables, temporary column names and text digests."""

import functools
import threading
import zipfile
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import configured
from tillstream.sources.files import Folder
from tillstream.sources.scratch import materialize, new_scratch_path

# Files per input split: WIDE for tables about as large as the input, NARROW for a few numbers per document.
WIDE, NARROW = 2, 1 / 8

_SHIP_LIBRARY_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its upstream shuffle files, and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits from the optimized plan's size statistics."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(
        size_bytes
        // df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        + 1,
        1 << 24,
    )


class WorkingTables:
    """Context manager for temporary tables derived from `source`, stored in a new directory that is deleted on exit.

    The directory is under `spark.checkpoint.dir`, so losing an executor reruns at most the current step. Each
    table's file count scales with the source size, regardless of the session's shuffle partition count.
    """

    def __init__(self, source: DataFrame):
        self._spark = source.sparkSession
        self._splits = estimate_input_splits(source)
        self._folder = new_scratch_path(self._spark, "working")
        self._count = 0

    def in_files(self, df: DataFrame, files_per_split: float) -> DataFrame:
        """Coalesce to the size-based target file count or the default parallelism, whichever is larger."""
        return df.coalesce(
            max(
                self._spark.sparkContext.defaultParallelism,
                int(files_per_split * self._splits),
            )
        )

    def write(self, df: DataFrame, files_per_split: float = WIDE) -> DataFrame:
        """Materialize an intermediate DataFrame like `settle`. It must not be referenced after the `with` block."""
        self._count += 1
        path = f"{self._folder}/{self._count}"
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            self.in_files(df, files_per_split).write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def write_narrow(self, df: DataFrame) -> DataFrame:
        """Call `write` with a lower file count, for tables with only a few numbers per document."""
        return self.write(df, NARROW)

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        parent, _, dir_name = self._folder.rpartition("/")
        Folder(self._spark, parent).remove(dir_name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "_result")
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join key. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def ship_library(context: SparkContext) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    with _SHIP_LIBRARY_LOCK:
        _add_archive(context)


@functools.cache
def _add_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    # Spark serves the archive from its own directory; executors never open this path directly.
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-code.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.write(source, source.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))
