"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Background:
    """Run actions in a thread pool. Exiting the `with` block waits for all of them and raises the first failure.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor()
        self._started: list[Future] = []

    def start(self, action: Callable, *args) -> Future:
        """Submit `action(*args)` to the thread pool and return its future."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args
        )
        self._started.append(future)
        return future

    def wait(self) -> None:
        """Wait for the actions submitted so far, and raise the first failure."""
        for future in self._started:
            future.result()

    def __enter__(self) -> "Background":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        # An action may submit further actions, so keep the pool open until all have finished.
        for future in self._started:
            future.exception()
        self._pool.shutdown()
        if error is None:
            self.wait()
