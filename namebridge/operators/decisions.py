"""Link each record to its best candidate if the score meets a threshold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.functions.cleaning import with_clean_name
from namebridge.operators.index import BlockingIndex
from namebridge.operators.register import NO_MATCH
from namebridge.plans.joins import compute_and_join_per_key
from namebridge.sources.tables import require_columns
from namebridge.sources.versions import Version, Versions

SIMILARITY_THRESHOLD = 0.7

SIMILARITY_ORDER = ("tfidf_similarity",)
PROBABILITY_ORDER = ("match_prob", "tfidf_similarity")


def select_best_candidate(
    pairs: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the top candidate per key, comparing ``score_cols`` in order and breaking ties by lowest id.

    Uses an aggregate rather than a window so that skewed keys are reduced before the shuffle. ``extra_aggs``
    are additional aggregates over each key's pairs.
    """
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    best_agg = F.expr(
        f"max(struct({', '.join(score_cols)}, ~candidate_company_id AS flipped_id)) AS best"
    )
    score_fields = {score_col: F.col(f"best.{score_col}") for score_col in score_cols}
    return (
        pairs.groupBy(*keys)
        .agg(best_agg, *extra_aggs)
        .withColumns(
            {"candidate_company_id": F.expr("~best.flipped_id"), **score_fields}
        )
        .drop("best")
    )


def apply_threshold(
    best_candidates: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    """Add a non-null ``company_id``: the candidate if its score meets the threshold, otherwise -1."""
    linked_id = F.when(F.col(score_col) >= threshold, F.col("candidate_company_id"))
    return best_candidates.withColumn(
        "company_id", F.coalesce(linked_id, F.lit(NO_MATCH))
    )


@dataclass(frozen=True)
class SimilarityLinker:
    """Links names by TF-IDF similarity alone, without labels or a classifier.

    Attributes:
        near_misses: Whether to also report the best candidate of unlinked names. Disabling this produces the
            same links at much lower cost, since companies below the threshold need not be searched.
    """

    index: BlockingIndex
    threshold: float = SIMILARITY_THRESHOLD
    near_misses: bool = True

    def link_each(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``name`` with its clean name, best candidate, similarity and ``company_id``.

        Like ``link``, this is lazy: the input is not read until an action runs, and is then read only once.
        """
        return self.link_cleaned(with_clean_name(df, self.index.cleaning).drop("name"))

    def link_cleaned(self, records: DataFrame) -> DataFrame:
        """Like ``link_each``, for rows that already have ``name_clean``."""
        return self._decide(
            compute_and_join_per_key(records, "name_clean", self._nearest)
        )

    def link(
        self, source: DataFrame, keys: Sequence[str] = ("test_index",)
    ) -> DataFrame:
        """Return one link per key. A key with multiple names gets the best candidate across all of them."""
        linked = self.link_each(deduplicate_records(source, keys))
        return self._decide(select_best_candidate(linked, keys, SIMILARITY_ORDER))

    def save(self, path: str) -> None:
        """Publish the index and the threshold as one new version under ``path``."""
        with Versions(
            self.index.companies.frame.sparkSession, path
        ).publish() as version:
            self.index.write_to(version)
            version.manifest.update(
                threshold=self.threshold, near_misses=self.near_misses
            )

    @classmethod
    def read_from(cls, version: Version) -> "SimilarityLinker":
        """Load a saved linker, using the default threshold if the version contains only an index."""
        settings = {
            name: version.manifest[name]
            for name in ("threshold", "near_misses")
            if name in version.manifest
        }
        return cls(BlockingIndex.read_from(version), **settings)

    def _nearest(self, names: DataFrame) -> DataFrame:
        return self.index.nearest(
            names, k=1, floor=0.0 if self.near_misses else self.threshold
        ).drop("candidate_rank")

    def _decide(self, best_candidates: DataFrame) -> DataFrame:
        return apply_threshold(best_candidates, "tfidf_similarity", self.threshold)


def deduplicate_records(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key and name combinations, raising an error if any of those columns is missing."""
    require_columns(source.columns, [*keys, "name"], "The source")
    return source.select(*keys, "name").distinct()
