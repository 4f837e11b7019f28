"""Mix sources to target weights using hash thresholds, without sorting or shuffling any document.

Every document is assigned a hash. Each source is repeated for as many full epochs as fit in its target, and the
remainder is filled with one more copy of the documents whose hash is below a threshold. The threshold comes from a
histogram of size by hash bucket, refining only the bucket in which the budget runs out. All budgets use the same
hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namebridge.llm.columns import text_or_empty, word_count
from namebridge.llm.staging import stage
from namebridge.plans.joins import Measured, materialize_with_size
from namebridge.plans.ordering import running_total

HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Sample documents from each ``source`` according to target weights.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a list assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed to the other sources by weight.

    Documents are never split, so a source misses its target by at most half a document. A null source is treated like
    any other. A null text has size 0. Rows with the same id and text are all counted and get the same number of copies.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 2.0
    seed: int = 0

    def plan(
        self, docs: DataFrame, shares: Sequence[float], size: Column | None = None
    ) -> DataFrame:
        """Compute each row's number of copies for several nested budgets, given as fractions of the total size.

        Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, the size ``taken``, ``copies``,
        ``source`` and ``share``. ``size`` defaults to the word count, but can be another measure such as a token count.
        """
        doc_sizes = self._sized(docs, size)
        return self._with_copies(doc_sizes, self._quotas(doc_sizes, shares)).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
            "share",
        )

    def take(
        self, docs: DataFrame, share: float, size: Column | None = None
    ) -> DataFrame:
        """Return the mixed dataset, with all input columns and each row repeated once per sampled copy."""
        keyed_docs = docs.select(F.struct("*").alias("row"), *self._keys())
        with_copies = self._with_copies(
            keyed_docs, self._quotas(self._sized(docs, size), [share])
        )
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _keys(self) -> list[Column]:
        """Return a null-safe join key for the source, which sorts nulls last, and the document hash."""
        source_key = F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        )
        doc_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 64 - HASH_BITS
        )
        return [source_key.alias("source_key"), doc_hash.alias("hash")]

    def _sized(self, docs: DataFrame, size: Column | None) -> DataFrame:
        size = (
            word_count(text_or_empty())
            if size is None
            else F.coalesce(size.cast("bigint"), F.lit(0))
        )
        return stage(docs.select("doc_id", "source", size.alias("size"), *self._keys()))

    @staticmethod
    def _with_copies(df: DataFrame, quotas: Measured) -> DataFrame:
        return quotas.join_to(df, "source_key").withColumn(
            "copies", F.expr("epochs + int(hash < threshold)")
        )

    def _quotas(self, doc_sizes: DataFrame, shares: Sequence[float]) -> Measured:
        """Return the ``target``, the number of full ``epochs`` and the hash ``threshold`` for each source and share."""
        totals = stage(
            doc_sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = stage(
            self._weighted(totals).withColumn(
                "cap", F.col("source_size") * float(self.max_epochs)
            )
        )
        levels = [
            F.struct(
                F.lit(float(share)).alias("share"),
                F.lit(_water_filling_level(sources, share)).alias("level"),
            )
            for share in dict.fromkeys(shares)
        ]
        targets = (
            sources.select("*", F.inline(F.array(*levels)))
            .selectExpr(
                "source_key",
                "share",
                "source_size",
                "least(cap, weight * level) AS target",
            )
            .withColumn(
                "epochs",
                F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))"),
            )
        )
        budgets = targets.selectExpr(
            "source_key", "share", "target - epochs * source_size AS budget"
        )
        thresholds = _find_hash_thresholds(doc_sizes, budgets.where("budget > 0"))
        return materialize_with_size(
            targets.join(thresholds, ["source_key", "share"], "left").fillna(
                {"threshold": 0}
            ),
            stage,
        )

    def _weighted(self, totals: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(F.col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return totals.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        numbered = running_total(
            totals.withColumn("one", F.lit(1)), "one", "source_key"
        )
        weight_index = (F.col("running_total") - 1) % len(self.weights)
        weight = F.get(
            F.lit([float(weight) for weight in self.weights]), weight_index.cast("int")
        )
        return numbered.select(*totals.columns, weight.alias("weight"))


def _water_filling_level(sources: DataFrame, share: float) -> float:
    """Return the target size per unit of weight, raised until uncapped sources absorb the excess of capped ones."""
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return level
        next_level = (share * total_size - (capped_size or 0)) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _find_hash_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``budget``, find the hash ``threshold`` below which its source's total document size is closest to it.

    Each pass narrows the hash range from ``lowest`` to ``highest`` to a single bucket, until one hash remains.
    """
    full_range = {"lowest": F.lit(0).cast("bigint"), "highest": F.lit(2**HASH_BITS)}
    unresolved = materialize_with_size(budgets.withColumns(full_range), stage)
    cumulative_window = Window.partitionBy("source_key", "share").orderBy("bucket")
    resolved_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            unresolved.join_to(
                doc_sizes.select("source_key", "hash", "size"), "source_key"
            )
            .where("size > 0 AND hash BETWEEN lowest AND highest")
            .groupBy(
                "source_key",
                "share",
                "budget",
                F.shiftright("hash", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
        )
        remaining_budget = F.col("budget") - (
            F.sum("size").over(cumulative_window) - F.col("size")
        )
        cutoff_buckets = stage(
            histogram.withColumn("budget", remaining_budget).where(
                "budget > 0 AND budget <= size"
            )
        )
        resolved_dfs.append(cutoff_buckets.where("lowest = highest"))
        unresolved = materialize_with_size(
            cutoff_buckets.where("lowest < highest").drop("bucket", "size"), stage
        )
        if not unresolved.rows:
            break
    resolved = reduce(DataFrame.union, resolved_dfs)
    return resolved.selectExpr(
        "source_key", "share", "lowest + int(2 * budget >= size) AS threshold"
    )
