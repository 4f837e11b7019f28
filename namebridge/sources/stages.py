"""Checkpointed stages of a long-running job, reused on restart if they are complete and their inputs are unchanged."""

import hashlib
import threading
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from namebridge.plans.joins import Measured
from namebridge.sources.versions import Version, Versions


def fingerprint(frame: DataFrame) -> tuple:
    """Compute a row count and content checksum in one scan, independent of row order and storage location."""
    # xxhash64 skips nulls, so hash a null indicator along with each column.
    hash_args = ", ".join(
        f"`{column}`, `{column}` IS NULL" for column in sorted(frame.columns)
    )
    return tuple(
        frame.selectExpr(
            "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"
        ).first()
    )


@dataclass(frozen=True)
class Stages:
    """Stage checkpoints under ``path``, keyed by a hash of their dependencies.

    Attributes:
        log: One entry per stage requested so far, with ``stage``, ``row_count`` and whether it was ``reused``.
    """

    spark: SparkSession
    path: str
    dependencies: tuple = ()
    log: list[dict] = field(default_factory=list)

    def given(self, *dependencies) -> "Stages":
        """Return a copy whose stages also depend on the given settings or fingerprints."""
        return replace(self, dependencies=self.dependencies + dependencies)

    def run(self, name: str, write_fn: Callable[[Version], object]) -> Version:
        """Return a checkpointed stage, calling ``write_fn`` if it is missing. It must contain a table called ``name``."""
        store = self._versions(name)
        version = store.latest()
        if not (reused := version is not None):
            with store.publish() as version:
                write_fn(version)
        self.log.append(
            {
                "stage": name,
                "row_count": version.manifest["tables"][name]["rows"],
                "reused": reused,
            }
        )
        return version

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> Measured:
        """Return a stage's checkpointed table, building it only if it does not exist."""
        return self.run(
            name, lambda version: version.write_table(name, build_fn())
        ).table(name)

    def results(self, name: str) -> "Results":
        """Return a store for many small results, such as trial metrics."""
        return Results(self._versions(name))

    def _versions(self, name: str) -> Versions:
        cache_key = hashlib.sha256(repr(self.dependencies).encode()).hexdigest()[:24]
        return Versions(self.spark, f"{self.path}/{name}/{cache_key}")


class Results:
    """A persistent mapping from the ``repr`` of a key to a row of metrics. Each save is atomic."""

    def __init__(self, store: Versions):
        latest_version = store.latest()
        self._versions = store
        self._lock = threading.Lock()
        self._earlier = self._all = latest_version.manifest if latest_version else {}

    def __contains__(self, key: object) -> bool:
        return repr(key) in self._all

    def __getitem__(self, key: object) -> dict:
        """Return the metrics for a key, and whether they were ``reused`` from a previous run."""
        return self._all[repr(key)] | {"reused": repr(key) in self._earlier}

    def save(self, metrics_by_key: dict[object, dict]) -> None:
        with self._lock:
            with self._versions.publish() as version:
                version.manifest.update(
                    self._all | {repr(key): row for key, row in metrics_by_key.items()}
                )
            self._all = version.manifest
