"""Directory operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._system = self._child(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")

    def _paths(self, statuses) -> list[str]:
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return [name for (name,) in self.glob("*")]

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the entries matching a wildcard pattern, each as a list of relative path components."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._system.globStatus(
            getattr(self._jvm, "org.apache.hadoop.fs.Path")(f"{escaped_path}/{pattern}")
        )
        return [
            path.split("/")[-1 - pattern.count("/") :] for path in self._paths(statuses)
        ]

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation, raising `FileExistsError` if the destination exists."""
        destination = self._child(new_name)
        if self._system.exists(destination):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._child(name), destination):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def set_modified(self, name: str, ts: int) -> None:
        """Set an entry's modification time, in epoch milliseconds."""
        self._system.setTimes(self._child(name), ts, -1)

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on paths that the caller created."""
        self._system.delete(self._child(name), True)
