"""Stage intermediate results in the cluster's shared directory, so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_PROPERTY = "namebridge.scratch"

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, and make sure that checkpoints go there.

    Only a local session may leave it unset; it gets a temporary folder that ends with the process.
    """
    context = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = context.getCheckpointDir()
        shared_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or checkpoint_dir
            or _create_temp_dir(context.master)
        )
        if checkpoint_dir is None:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="namebridge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect tables written without an explicit path to a new scratch directory, and delete it on exit.

    Threads started inside the block through ``run_concurrently`` inherit the directory. Other threads do not.
    """
    context = spark.sparkContext
    scratch_dir = new_staging_path(spark, "scratch")
    previous_dir = context.getLocalProperty(SCRATCH_PROPERTY)
    context.setLocalProperty(SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        context.setLocalProperty(SCRATCH_PROPERTY, previous_dir)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, which is deleted when the enclosing ``scratch`` block exits."""
    return f"{spark.sparkContext.getLocalProperty(SCRATCH_PROPERTY) or get_shared_dir(spark)}/table-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning and row order."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def write_and_read(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    Unlike a checkpoint, this also resets the optimizer's size estimates, which blow up in iterative self-joins.
    """
    spark = frame.sparkSession
    path = path or new_table_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
