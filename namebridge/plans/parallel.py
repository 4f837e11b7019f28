"""Parallelism helpers for small but CPU-intensive rows, and for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 8
# Roughly ten thousand compressed names.
BYTES_PER_TASK = 256 * 1024
NUM_MERGE_GROUPS = 64


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the maximum stage parallelism: the larger of the shuffle partition count and the core count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Return the task count for CPU-intensive work on ``df``: at least one per core, up to the shuffle partition count.

    Adaptive query execution sizes tasks by bytes, which yields far too few tasks when every name requires a search.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = get_max_parallelism(df.sparkSession)
    if max_tasks == num_cores:
        return num_cores
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return max(num_cores, min(max_tasks, estimated_bytes // bytes_per_task))


def assign_merge_group() -> Column:
    """Assign each partition a ``_group``, so that sketches merge in two levels without reducing scan parallelism."""
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("_group")


def repartition_small_scan(scan_df: DataFrame, distinct: bool = False) -> DataFrame:
    """Optionally deduplicate a scan, and repartition it if it has far fewer splits than there are cores.

    A large scan already has enough tasks and is not repartitioned.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    df = scan_df.distinct() if distinct else scan_df
    return (
        df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= num_cores
        else df
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable, limit: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run independent jobs concurrently under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    limit: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item concurrently, and return the results in order."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), limit=limit
    )
