"""Character n-gram TF-IDF vectors, represented as DataFrames with one row per name and n-gram."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.grams import character_ngrams, character_ngrams_by_word
from namebridge.plans.joins import Measured
from namebridge.plans.parallel import repartition_small_scan, estimate_task_count


@dataclass(frozen=True)
class GramSettings:
    """N-gram length range in characters, and the minimum number of companies (``min_df``) an n-gram must occur in."""

    min_length: int = 3
    max_length: int = 5
    min_df: int = 2

    def __post_init__(self):
        if not 1 <= self.min_length <= self.max_length:
            raise ValueError("Gram lengths must satisfy 1 <= min_length <= max_length.")

    def of(self, column: str) -> Column:
        """Return the n-grams of a column of cleaned names."""
        return character_ngrams(column, self.min_length, self.max_length)

    def by_word(self, column: str) -> Column:
        """Return the n-grams of a column of cleaned names, grouped by word."""
        return character_ngrams_by_word(column, self.min_length, self.max_length)


def count_grams(
    names_df: DataFrame, key: str, gram_settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return the term frequency ``tf`` of each ``gram`` in each name. ``key`` must be unique per row.

    The names are partitioned by key first, so that their far more numerous n-grams are never shuffled.
    """
    return (
        names_df.repartition(estimate_task_count(names_df), key)
        .select(key, F.explode(gram_settings.of("name_clean")).alias("gram"))
        .groupBy(key, "gram")
        .agg(F.expr("count(*) AS tf"))
    )


def fit_vocabulary(
    names: Measured, gram_settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return the n-grams occurring in at least ``min_df`` names, with document frequency ``df`` and smoothed ``idf``."""
    return (
        repartition_small_scan(names.frame)
        .select(
            F.explode(F.array_distinct(gram_settings.of("name_clean"))).alias("gram")
        )
        .groupBy("gram")
        .agg(F.expr("count(*) AS df"))
        .where(f"df >= {gram_settings.min_df}")
        .selectExpr("gram", "df", f"ln({1 + names.rows} / (1 + df)) + 1 AS idf")
    )


def compute_unit_vectors(
    names_df: DataFrame,
    key: str,
    vocabulary: Measured,
    gram_settings: GramSettings = GramSettings(),
) -> DataFrame:
    """Return ``key``, ``gram`` and ``weight``: tf * idf over in-vocabulary n-grams, L2-normalized per name."""
    terms_df = vocabulary.join_to(count_grams(names_df, key, gram_settings), "gram")
    weight = F.expr("tf * idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return terms_df.select(key, "gram", (weight / norm).alias("weight"))
