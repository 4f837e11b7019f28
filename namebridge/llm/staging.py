"""Share intermediate results between steps: stage tables in the shared directory and broadcast small models."""

import pickle
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from namebridge.plans.staging import new_table_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_found_by_writes = WeakKeyDictionary()
_writes_lock = threading.Lock()


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in the shared directory, and read it back.

    Spark normally keeps shuffle files until their plan is garbage collected, so a multi-step job would retain several
    copies of the corpus. They are no longer needed once the table is written, so the write enables shuffle cleanup.
    """
    spark = frame.sparkSession
    path = path or new_table_path(spark)
    with _enable_shuffle_cleanup(spark):
        frame.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. With concurrent writes, the last to finish restores the original setting."""
    with _writes_lock:
        saved_values = _found_by_writes.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writes_lock:
            original_value = saved_values.pop()
            if not saved_values:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, original_value)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
