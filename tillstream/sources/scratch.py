"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local_mode

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@functools.cache
def _create_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstream-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Paths are grouped by application so that its owner can clean them up."""
    return f"{get_scratch_root(spark)}/tillstream-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch directory as Parquet and read them back.

    The result is computed once, has no lineage and survives executor loss. Spark uses the compressed file size
    to decide whether to broadcast it in a join; the in-memory size can be many times larger.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.options(**NO_SUCCESS_FILE).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
