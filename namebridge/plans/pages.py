"""Batch sources that let every task scan a whole table without a shuffle, from a broadcast or from Parquet files."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from namebridge.sources.folders import resolve_filesystem

# Called inside a task to iterate over the table in record batches.
BatchSource = Callable[[], Iterable[pa.RecordBatch]]


def broadcast_batch_source(df: DataFrame, rows: int) -> BatchSource:
    """Return a batch source backed by a broadcast of ``df``. The caller must check that it is small enough."""
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        df.toArrow().combine_chunks()
    )
    return lambda: broadcast_table.value.to_batches(rows)


def parquet_batch_source(parquet_df: DataFrame, rows: int) -> BatchSource:
    """Return a batch source that reads a Parquet table of any size directly from its files in each task."""
    return partial(_read, sorted(parquet_df.inputFiles()), rows)


def _read(files: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    for file in files:
        filesystem, path = resolve_filesystem(file)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for row_group in range(parquet_file.num_row_groups):
                yield from _read_row_group(parquet_file, row_group).to_batches(rows)


def _read_row_group(parquet_file: pq.ParquetFile, row_group: int) -> pa.Table:
    """Read a row group one column at a time, since a reader retains several copies of decoded data until closed."""
    columns = {}
    for name in parquet_file.schema_arrow.names:
        pa.default_memory_pool().release_unused()
        columns[name] = parquet_file.read_row_group(
            row_group, [name], use_threads=False
        )[name]
    pa.default_memory_pool().release_unused()
    return pa.table(columns)
