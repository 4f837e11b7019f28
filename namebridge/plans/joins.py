"""Join helpers that broadcast only tables of measured size, and otherwise salt hot keys to handle skew."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from namebridge.plans.parallel import (
    assign_merge_group,
    get_max_parallelism,
    estimate_task_count,
)
from namebridge.plans.staging import materialize

BROADCAST_SETTING = "spark.namebridge.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = "512m"

# A broadcast hash table needs several times the raw size of its rows while it is built and transferred.
HASH_TABLE_OVERHEAD = 8
FIELD_BYTES = 16

MAX_HOT_KEYS = 256
MIN_HOT_ROWS = 100
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the memory limit in bytes for broadcasting a measured table; 0 disables broadcasting."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limit = parse_bytes(spark.conf.get(BROADCAST_SETTING, DEFAULT_BROADCAST_LIMIT))
    max_result_size = parse_bytes(spark.conf.get("spark.driver.maxResultSize", "1g"))
    return min(limit, max_result_size // 2) if max_result_size else limit


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys, including null, whose row count exceeds half the average number of rows per task."""
    num_tasks = estimate_task_count(df)
    max_keys = min(2 * num_tasks, MAX_HOT_KEYS)
    # Each task builds a fixed-size sketch. Sketches are merged into a few groups, and only those are collected.
    grouped = df.select(key, assign_merge_group()).groupBy("_group")
    key_counts, total_rows = Counter(), 0
    for _, top_keys, num_rows in grouped.agg(
        F.expr(f"approx_top_k({key}, {max_keys}, {8 * max_keys})"), F.count("*")
    ).collect():
        key_counts.update(dict(top_keys))
        total_rows += num_rows
    return _filter_hot_keys(key_counts.most_common(max_keys), total_rows, num_tasks)


def find_hot_keys_from_counts(counts_df: DataFrame, key: str) -> list:
    """Like ``find_hot_keys``, but for a materialized DataFrame that already has a ``count`` per key."""
    top_keys = (
        counts_df.select(key, "count").orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    if not top_keys or top_keys[0]["count"] <= MIN_HOT_ROWS:
        return []
    return _filter_hot_keys(
        top_keys,
        counts_df.agg(F.sum("count")).first()[0],
        get_max_parallelism(counts_df.sparkSession),
    )


def _filter_hot_keys(key_counts: list[tuple], total_rows: int, num_tasks: int) -> list:
    return [
        value
        for value, count in key_counts
        if count > max(total_rows / (2 * num_tasks), MIN_HOT_ROWS)
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
    unique: bool = False,
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Rows with hot keys are salted across all tasks, and only their lookup rows are replicated. Milder skew is left to
    adaptive query execution. Unless ``hot`` is given, ``df`` is read twice, so it should be cheap or materialized.
    If the lookup is declared ``unique`` per key, Spark skips it entirely when a left join uses none of its columns.
    """

    def prepare_lookup(right_df: DataFrame, *join_keys: str) -> DataFrame:
        return (right_df.dropDuplicates(list(join_keys)) if unique else right_df).hint(
            "merge"
        )

    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(prepare_lookup(lookup_df, key), key, how)
    num_salts = SALTS_PER_TASK * estimate_task_count(df)
    is_hot = F.col(key).isin(hot)
    # Any salt matches the same lookup rows, but it must be deterministic so that task retries partition identically.
    salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.hash(*df.columns), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated_df = prepare_lookup(
        lookup_df.withColumn("_salt", all_salts), key, "_salt"
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def compute_and_join_per_key(
    df: DataFrame, key: str, compute_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute one row per distinct key with ``compute_fn`` and left-join the result to ``df``, in one lazy plan.

    Hot keys need not be known in advance. Every row is salted by a hash of its content, and a key's result is
    replicated only to the salts it occurs with: once for a rare key, and a few times per task for a hot one. If the
    key is non-nullable, all branches reuse the first shuffle, so ``df`` is computed only once.
    """
    num_salts = SALTS_PER_TASK * get_max_parallelism(df.sparkSession)
    salt = F.coalesce(
        F.pmod(F.hash(*(f"`{column}`" for column in df.columns)), F.lit(num_salts)),
        F.lit(0),
    )
    salted_df = df.repartition(F.col(key), salt).withColumn("_salt", salt)
    key_salts_df = salted_df.select(key, "_salt").distinct()
    replicated_df = key_salts_df.join(
        compute_fn(key_salts_df.select(key).distinct()).hint("merge"), key
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its exact row count and total bytes of string data."""

    frame: DataFrame
    rows: int
    text_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        estimated_bytes = (
            self.rows * len(self.frame.columns) * FIELD_BYTES + self.text_bytes
        )
        return estimated_bytes * HASH_TABLE_OVERHEAD < get_broadcast_limit(
            self.frame.sparkSession
        )

    def renamed(self, **column_mapping: str) -> "Measured":
        return Measured(
            self.frame.withColumnsRenamed(column_mapping), self.rows, self.text_bytes
        )

    def join_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join this table to ``df``, using a broadcast join if it fits and a salted join otherwise."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.frame), key, how)
        return salted_join(df, self.frame, key, how)


def materialize_with_size(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> Measured:
    """Materialize a DataFrame of scalar columns and measure its size in the same pass."""
    size_exprs = [
        f"coalesce(sum(octet_length(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"{' + '.join(size_exprs) or 0} AS text_bytes"),
    )
    return Measured(materialize_fn(observed_df), **observation.get)
