"""Submit independent Spark jobs concurrently, so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit[T](
    pool: Executor, spark: SparkSession, job: Callable[..., T], *args
) -> Future[T]:
    """Submit a job to the pool, inheriting the caller's job group, tags and scratch space."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), *args)


def map_concurrently[A, T](
    spark: SparkSession, job: Callable[[A], T], items: Iterable[A], threads: int = 8
) -> list[T]:
    """Apply a job to every item concurrently and return the results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [submit(pool, spark, job, item) for item in items]
        return [future.result() for future in futures]
