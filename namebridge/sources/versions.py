"""Publish results atomically on any file system that Spark can write to.

Each write goes to a new numbered directory and is committed only once its manifest exists. Readers use the
latest committed version. A rerun therefore replaces a result without deleting anything, a failed run leaves
the previous result current, and readers never see a mix of two versions. Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from namebridge.plans.joins import Measured, materialize_with_size
from namebridge.plans.staging import write_and_read

MANIFEST_FILE = "_manifest.json"
LATEST_POINTER_FILE = "_newest"
VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass
class Version:
    """A directory of tables or files, with a manifest holding their metadata."""

    spark: SparkSession
    path: str
    manifest: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    def write_table(
        self,
        name: str,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], DataFrame] = write_and_read,
    ) -> Measured:
        """Write a Parquet table and record its schema and size in the manifest."""
        table = materialize_with_size(
            df, lambda observed_df: write_fn(observed_df, f"{self.path}/{name}")
        )
        metadata = {
            "schema": table.frame.schema.toDDL(),
            "rows": table.rows,
            "text_bytes": table.text_bytes,
        }
        self.manifest.setdefault("tables", {})[name] = metadata
        return table

    def table(self, name: str) -> Measured:
        metadata = self.manifest["tables"][name]
        df = self.spark.read.schema(metadata["schema"]).parquet(f"{self.path}/{name}")
        return Measured(df, metadata["rows"], metadata["text_bytes"])


class Versions:
    """Stores the versions of one result under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: dict[str, str] = {}

    def latest(self) -> Version | None:
        """Return the latest committed version, if any. Lists the directory only if the pointer file is unusable."""
        for name in chain(self._pointed_at(), self._newest_first()):
            manifest_path = self._hadoop_path(f"{self.path}/{name}/{MANIFEST_FILE}")
            if self._files.exists(manifest_path):
                return Version(
                    self.spark,
                    f"{self.path}/{name}",
                    json.loads(self._read(manifest_path)),
                )
        return None

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"Nothing has been published under {self.path}.")

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it as the current version if the block exits without error."""
        latest_version = self.latest()
        version_number = (
            int(VERSION_NAME_PATTERN.fullmatch(latest_version.name)[1]) + 1
            if latest_version
            else 1
        )
        version = Version(
            self.spark, f"{self.path}/v{version_number:010d}-{uuid4().hex[:8]}"
        )
        yield version
        temp_manifest_path = self._hadoop_path(f"{version.path}/{MANIFEST_FILE}.draft")
        self._write(temp_manifest_path, json.dumps(version.manifest, indent=2).encode())
        # Update the pointer before committing, so that it never references a stale committed version.
        self._write(
            self._hadoop_path(f"{self.path}/{LATEST_POINTER_FILE}"),
            version.name.encode(),
        )
        if not self._files.rename(
            temp_manifest_path, self._hadoop_path(f"{version.path}/{MANIFEST_FILE}")
        ):
            raise OSError(f"Could not publish {version.path}.")
        self._published[version.name] = version.path

    def withdraw(self, name: str) -> None:
        """Delete a superseded version published by this instance. Raises ``KeyError`` for any other name."""
        self._files.delete(self._hadoop_path(self._published.pop(name)), True)

    def _pointed_at(self) -> list[str]:
        """Return a list with the version name in the pointer file, empty if the file is missing or being written."""
        pointer_path = self._hadoop_path(f"{self.path}/{LATEST_POINTER_FILE}")
        try:
            name = (
                self._read(pointer_path).decode()
                if self._files.exists(pointer_path)
                else ""
            )
        except Py4JJavaError:
            return []
        return [name] if VERSION_NAME_PATTERN.fullmatch(name) else []

    def _newest_first(self) -> Iterator[str]:
        """Yield all version names, committed or not, newest first. Relies on Hadoop sorting glob matches by name."""
        entries = self._files.globStatus(self._hadoop_path(f"{self.path}/v*")) or ()
        for index in reversed(range(len(entries))):
            name = entries[index].getPath().getName()
            if VERSION_NAME_PATTERN.fullmatch(name):
                yield name

    def _read(self, path) -> bytes:
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _write(self, path, content: bytes) -> None:
        stream = self._files.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
