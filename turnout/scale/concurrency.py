"""Submit independent Spark jobs concurrently so that small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> Iterator[T]:
    """Run ``steps`` in threads that inherit the caller's job group, and yield their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        yield from pool.map(
            lambda step: step(),
            [inheritable_thread_target(spark)(step) for step in steps],
        )
