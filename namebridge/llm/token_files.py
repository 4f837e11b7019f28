"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard under ``shards/`` holds a range of documents, in ascending ``doc_id`` order, as little-endian arrays:

``NAME.tokens``   concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
``NAME.offsets``  uint64: the start offset of each document, followed by the shard's total token count
``NAME.doc_ids``  int64: the document ids; documents with a null id come last and are not listed

The Parquet table ``manifest`` has one row per shard, with the prefix sums ``first_document`` and ``first_token`` as its
global offsets in the corpus. Every task attempt writes under a unique name, and only the attempts that Spark commits
appear in the manifest, so lost executors and speculative tasks cannot corrupt the output.
"""

import os
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.llm.batches import to_binary_array, chunk_by_size, split_batches
from namebridge.llm.encoding import TEXT_BATCH_BYTES, Encoder
from namebridge.llm.staging import broadcast, stage
from namebridge.plans.ordering import running_total

SHARD_FILE_KINDS = ("tokens", "offsets", "doc_ids")
TOKEN_BATCH_SIZE = 2_000_000


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, end_id: int, shards: int | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write the shards to ``path`` and return the manifest.

    ``path`` must be a new directory that all executors can access. A null text is stored as just ``end_id``. Rows with
    duplicate ids are all kept, ordered by text hash; null ids come last. At most ``shards`` shards are written, which
    defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(shards, *sort_keys)
    write_fn = partial(
        _write_shard, _qualify_path(spark, path), broadcast(spark, encoder), end_id
    )
    schema = "shard bigint, name string, dtype string, documents bigint, tokens bigint"
    manifest = stage(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(write_fn, schema)
    )
    for count_col, offset_col in (
        ("documents", "first_document"),
        ("tokens", "first_token"),
    ):
        totals_df = running_total(manifest, count_col, "shard")
        manifest = totals_df.select(
            *manifest.columns,
            (F.col("running_total") - F.col(count_col)).alias(offset_col),
        )
    return stage(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as packed uint32."""
    manifest = spark.read.parquet(f"{path}/manifest")
    read_fn = partial(_read_shards, _qualify_path(spark, path))
    partitioned_df = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return partitioned_df.mapInArrow(
        read_fn, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@dataclass(frozen=True)
class TokenShard:
    """The arrays of one shard, usable without Spark. ``shard[i]`` returns the token ids of document ``i``."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, path: str, name: str, dtype: str) -> "TokenShard":
        """Memory-map a shard listed in the manifest, or read it into memory if the file system is not local."""
        fs, base_dir = _resolve_file_system(path)

        def load_array(kind: str, array_dtype: str) -> np.ndarray:
            file = f"{base_dir}/shards/{name}.{kind}"
            with (
                pa.memory_map(file)
                if isinstance(fs, LocalFileSystem)
                else fs.open_input_file(file)
            ) as source:
                return np.frombuffer(source.read_buffer(), array_dtype)

        return cls(*map(load_array, SHARD_FILE_KINDS, (dtype, "<u8", "<i8")))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified Hadoop path, so that every task resolves it to the same location as Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    if not urlsplit(path).scheme:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_shard(
    path: str, encoder: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    batches = split_batches(batches, TEXT_BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid4().hex[:12]}"
    num_docs = 0
    num_tokens = 0
    fs, base_dir = _resolve_file_system(path)
    fs.create_dir(f"{base_dir}/shards")
    with ExitStack() as stack:
        streams = {
            kind: stack.enter_context(
                fs.open_output_stream(f"{base_dir}/shards/{name}.{kind}")
            )
            for kind in SHARD_FILE_KINDS
        }
        streams["offsets"].write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            token_ids, batch_offsets = encoder.value.ids(batch["text"], end_id)
            streams["tokens"].write(token_ids)
            streams["offsets"].write((num_tokens + batch_offsets[1:]).astype("<u8"))
            streams["doc_ids"].write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8")
            )
            num_docs, num_tokens = num_docs + len(batch), num_tokens + len(token_ids)
    metadata = {
        "shard": shard_id,
        "name": name,
        "dtype": encoder.value.dtype.str,
        "documents": num_docs,
        "tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _read_shards(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for metadata in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard.open(path, metadata["name"], metadata["dtype"])
        if (len(shard), len(shard.tokens)) != (
            metadata["documents"],
            metadata["tokens"],
        ):
            raise OSError(
                f"Shard {metadata['name']} in {path} does not have the size that the manifest records."
            )
        offsets = shard.offsets.astype(np.int64)
        doc_ids = pa.concat_arrays(
            [
                pa.array(shard.doc_ids),
                pa.nulls(len(shard) - len(shard.doc_ids), pa.int64()),
            ]
        )
        for start, end in chunk_by_size(np.diff(offsets), TOKEN_BATCH_SIZE):
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": metadata["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        shard.tokens[bounds[0] : bounds[-1]].astype("<u4"),
                        bounds - bounds[0],
                    ),
                }
            )
