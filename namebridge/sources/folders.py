"""List and read arbitrary files in a directory on the executors.

Spark's built-in readers skip files whose names start with a dot or an underscore, silently replace invalid bytes, and
collect all file names on the driver. Here, tasks list and read files through Arrow, which supports mounted file
systems, HDFS and the common object stores.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from io import BufferedReader
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.plans.parallel import get_max_parallelism
from namebridge.plans.staging import write_and_read
from namebridge.sources.tables import create_small_dataframe

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Cap the split size, since a task holds several copies of a split in memory.
MAX_SPLIT_BYTES = 32 << 20
ENTRIES_PER_BATCH = 50_000

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# A file is treated as compressed if it has one of these extensions and starts with that codec's magic bytes.
COMPRESSION_CODECS = {
    "gz": ("gzip", b"\x1f\x8b"),
    "bz2": ("bz2", b"BZh"),
    "zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}

_ENTRY_SCHEMA = "file string, byte_count bigint, is_folder boolean"
_LINE_SCHEMA = "file string, split bigint, line bigint, value binary, bad_byte bigint, too_long boolean"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a Spark-style URI, and the path within it."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(
        parts._replace(scheme=ARROW_SCHEMES.get(parts.scheme, parts.scheme)).geturl()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark would, so that it is valid on any executor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toString()
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI and ``byte_count`` of every ``file`` at or under a path, which may be a glob pattern.

    Directories at the same depth are listed in parallel on the executors. Only glob matches pass through the driver.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not (
        matches := (
            [filesystem.getFileStatus(hadoop_path)]
            if filesystem.exists(hadoop_path)
            else filesystem.globStatus(hadoop_path)
        )
    ):
        raise FileNotFoundError(f"There is no file or folder {path}.")
    roots = [
        {
            "file": match.getPath().toUri().toString(),
            "byte_count": match.getLen(),
            "is_folder": match.isDirectory(),
        }
        for match in matches
    ]
    level_dfs = [create_small_dataframe(spark, roots, _ENTRY_SCHEMA)]
    num_dirs = sum(root["is_folder"] for root in roots)
    while num_dirs:
        dirs_df = (
            level_dfs[-1]
            .where("is_folder")
            .repartition(min(num_dirs, get_max_parallelism(spark)))
        )
        level_dfs.append(
            write_and_read(dirs_df.mapInArrow(_list_children, _ENTRY_SCHEMA))
        )
        num_dirs = level_dfs[-1].where("is_folder").count()
    return reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")


def read_lines(files_df: DataFrame, max_line_bytes: int) -> DataFrame:
    """Return the LF-terminated lines of the listed files. Large files are split across tasks; small files share one.

    ``at`` holds the byte offsets of the line's ``split`` and of the ``line`` itself. ``value`` excludes the LF and the
    file's byte order mark. If a line is not valid UTF-8, ``bad_byte`` is the file offset of its first invalid byte.
    ``value`` is null for such lines and for lines that are ``too_long``. A compressed file is read by a single task,
    and its offsets refer to the decompressed text.
    """
    spark = files_df.sparkSession
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    split_bytes = min(parse_byte_size(spark.conf.get(SPLIT_SETTING)), MAX_SPLIT_BYTES)
    max_offset = F.when(
        F.substring_index("file", ".", -1).isin(*COMPRESSION_CODECS), 0
    ).otherwise(F.col("byte_count") - 1)
    splits_df = files_df.where("byte_count > 0").withColumn(
        "split", F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
    )
    num_splits, total_bytes = splits_df.selectExpr(
        "count(*)", f"coalesce(sum(least(byte_count - split, {split_bytes})), 0)"
    ).first()
    num_partitions = max(
        1 + total_bytes // MAX_SPLIT_BYTES, min(num_splits, get_max_parallelism(spark))
    )
    lines_df = splits_df.repartition(num_partitions, "file", "split").mapInArrow(
        partial(_read_splits, split_bytes, max_line_bytes), _LINE_SCHEMA
    )
    return lines_df.selectExpr(
        "file",
        "struct(split, line) AS at",
        "string(value) AS value",
        "bad_byte",
        "too_long",
    )


def _list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dir_uri in batch["file"].to_pylist():
            filesystem, path = resolve_filesystem(dir_uri)
            entries = filesystem.get_file_info(fs.FileSelector(path))
            columns = {
                "file": [
                    f"{dir_uri.rstrip('/')}/{quote(entry.base_name, safe='=')}"
                    for entry in entries
                ],
                "byte_count": [entry.size for entry in entries],
                "is_folder": [entry.type == fs.FileType.Directory for entry in entries],
            }
            yield from pa.table(columns, batch.schema).to_batches(ENTRIES_PER_BATCH)


def _read_splits(
    split_bytes: int, max_line_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_uri, split_start in zip(
            batch["file"].to_pylist(), batch["split"].to_pylist()
        ):
            filesystem, path = resolve_filesystem(file_uri)
            with filesystem.open_input_file(path) as source:
                # Read an oversized line slightly past the limit so that no character within the limit is truncated.
                if compression := COMPRESSION_CODECS.get(file_uri.rpartition(".")[2]):
                    chunks = _decompress_chunks(
                        source, *compression, split_bytes, max_line_bytes + 4
                    )
                else:
                    chunks = _split(
                        source, split_start, split_bytes, max_line_bytes + 4
                    )
                yield from (
                    _to_line_batch(file_uri, offset, data, max_line_bytes)
                    for offset, data in chunks
                    if data
                )


def _split(
    source: pa.NativeFile, start: int, split_bytes: int, readline_limit: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of the lines that start within a byte range of a file, if there are any."""
    source.seek(max(start - 1, 0))
    reader = BufferedReader(source)
    offset = start - 1 + len(reader.readline(split_bytes + 1)) if start else 0
    if offset < start + split_bytes:
        yield offset, reader.read(start + split_bytes - 1 - offset) + reader.readline(
            readline_limit
        )


def _decompress_chunks(
    source: pa.NativeFile,
    codec: str,
    magic: bytes,
    chunk_bytes: int,
    readline_limit: int,
) -> Iterator[tuple[int, bytes]]:
    """Yield a possibly compressed file in chunks of whole lines. Corruption is reported as an invalid UTF-8 byte."""
    is_compressed = source.read(len(magic)) == magic
    offset = source.seek(0)
    reader = BufferedReader(
        pa.CompressedInputStream(source, codec) if is_compressed else source
    )
    try:
        while data := reader.read(chunk_bytes) + reader.readline(readline_limit):
            yield offset, data
            offset += len(data)
    except OSError:
        yield offset, b"\xff"


def _to_line_batch(
    file_uri: str, offset: int, data: bytes, max_line_bytes: int
) -> pa.RecordBatch:
    lines = data.removesuffix(b"\n").split(b"\n")
    lengths = np.fromiter(map(len, lines), np.int64)
    line_offsets = offset + np.cumsum(lengths + 1) - lengths - 1
    too_long = lengths > max_line_bytes
    valid_lengths = (
        lengths
        if _utf8_prefix_length(data) == len(data)
        else np.fromiter(map(_utf8_prefix_length, lines), np.int64)
    )
    if offset == 0:
        lines[0] = lines[0].removeprefix(BOM_UTF8)
    return pa.record_batch(
        {
            "file": pa.repeat(file_uri, len(lines)),
            "split": np.full(len(lines), offset),
            "line": line_offsets,
            "value": pa.array(
                lines, pa.binary(), mask=too_long | (valid_lengths < lengths)
            ),
            "bad_byte": pa.array(
                line_offsets + valid_lengths,
                mask=valid_lengths >= np.minimum(lengths, max_line_bytes),
            ),
            "too_long": too_long,
        }
    )


def _utf8_prefix_length(data: bytes) -> int:
    """Return the length of the longest valid UTF-8 prefix."""
    try:
        data.decode()
    except UnicodeDecodeError as error:
        return error.start
    return len(data)
