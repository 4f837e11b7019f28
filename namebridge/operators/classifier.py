"""Boosted-tree classifier that predicts the match probability of candidate pairs."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.functions.trees import Forest, TreeSettings
from namebridge.operators.boosting import (
    Examples,
    FitSpec,
    fit_boosted_trees,
    feature_array,
)
from namebridge.operators.bundles import to_feature_matrix
from namebridge.operators.features import FEATURES
from namebridge.sources.versions import Version

SEED = 42
# Scoring batch size. Larger batches have more similar pairs, which traverse the trees together. Affects only speed.
SCORED_AT_ONCE = 250_000


@dataclass(frozen=True)
class PairClassifier:
    """A fitted tree ensemble, stored as a leaf table along with the expected feature order.

    The settings bound the size of the table. If the table is empty, every pair gets probability 0.
    """

    leaves: pa.Table
    settings: TreeSettings
    features: tuple[str, ...] = FEATURES

    @classmethod
    def fit(
        cls,
        examples: Examples,
        settings: TreeSettings = TreeSettings(),
        features: tuple[str, ...] = FEATURES,
        seed: int = SEED,
    ) -> "PairClassifier":
        """Train a classifier to predict ``match`` from the features."""
        [leaves] = fit_boosted_trees(
            examples, [FitSpec(settings)], features, F.lit(0), seed
        )
        return cls(leaves, settings, features)

    def first_trees(self, count: int) -> "PairClassifier":
        """Truncate the ensemble to its first ``count`` trees, equivalent to stopping training at that point."""
        settings = replace(self.settings, trees=min(count, self.settings.trees))
        return PairClassifier(
            self.leaves.filter(pc.field("tree") < count), settings, self.features
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``match_prob`` to ``pairs``, which must contain the feature columns."""
        leaves = self.leaves
        num_features = len(self.features)

        @F.arrow_udf("double")
        def match_prob(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            forest = Forest(leaves, num_features)
            return (
                pa.array(forest.probabilities(to_feature_matrix(batch)))
                for batch in _coalesce_batches(batches)
            )

        return pairs.withColumn("match_prob", match_prob(feature_array(self.features)))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain."""
        gains = np.bincount(
            self.leaves["feature"].to_numpy(),
            self.leaves["gain"].to_numpy(),
            len(self.features),
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def write_to(self, version: Version) -> None:
        version.write_table(
            "classifier", version.spark.createDataFrame(self.leaves).coalesce(1)
        )
        version.manifest.update(trees=asdict(self.settings), features=self.features)

    @classmethod
    def read_from(cls, version: Version) -> "PairClassifier":
        leaves = (
            version.table("classifier")
            .frame.toArrow()
            .sort_by([("tree", "ascending"), ("leaf", "ascending")])
        )
        return cls(
            leaves,
            TreeSettings(**version.manifest["trees"]),
            tuple(version.manifest["features"]),
        )


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[pa.ChunkedArray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= SCORED_AT_ONCE:
            yield pa.chunked_array(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.chunked_array(buffer)
