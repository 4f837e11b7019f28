from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from namebridge.plans.joins import (
    compute_and_join_per_key,
    materialize_with_size,
    salted_join,
)
from namebridge.plans.ordering import running_total
from namebridge.plans.parallel import estimate_task_count, run_concurrently
from namebridge.plans.staging import (
    materialize,
    scratch,
    get_shared_dir,
    write_and_read,
)
from namebridge.queries import profiling
from tests.helpers import assert_rows_equal, frame, jobs_started, get_physical_plan


@pytest.fixture
def fixed_partitions(spark):
    """Return a session with AQE disabled, so small partitions are not coalesced and reflect the distribution at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    df = frame(
        spark,
        [(n, ("hot", "hot", None, f"k{n % 50}")[n % 4]) for n in range(400)],
        "id bigint, key string",
    )
    lookup_df = frame(
        spark,
        [("hot", 1), ("hot", 2), ("k3", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    assert_rows_equal(
        salted_join(df, lookup_df, "key", how),
        map(tuple, df.join(lookup_df, "key", how).collect()),
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_join_distributes_skewed_key(fixed_partitions, hot_key):
    df = fixed_partitions.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = fixed_partitions.range(-1, 60_000).selectExpr(
        "id AS key", "id AS value"
    )
    sizes_df = (
        salted_join(df, lookup_df, "key", "left")
        .groupBy(F.spark_partition_id())
        .agg(F.count("id"), F.max("value"))
    )
    assert max(size for _, size, _ in sizes_df.collect()) < 60_000 / 7


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_per_key_join_is_lazy_and_distributes_unknown_skewed_key(
    fixed_partitions, hot_key
):
    df = fixed_partitions.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    with jobs_started(fixed_partitions) as jobs:
        joined_df = compute_and_join_per_key(
            df,
            "key",
            lambda keys: keys.where("key != 7").selectExpr("key", "2 * key AS value"),
        )
    mismatch_count = F.expr("count_if(NOT value <=> nullif(2 * key, 14))")
    _, sizes, mismatches = zip(
        *joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"), mismatch_count)
        .collect()
    )
    assert not jobs and not any(mismatches)
    assert sum(sizes) == 60_000 > 7 * max(sizes)


def test_materialized_size_is_exact_and_controls_broadcast(spark, request):
    lookup = materialize_with_size(
        frame(spark, [(1, "é"), (2, None)], "id bigint, text string")
    )
    assert (lookup.rows, lookup.text_bytes) == (2, 2)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup.join_to(spark.range(5), "id")
    )
    request.getfixturevalue("without_broadcasts")
    assert "Broadcast" not in get_physical_plan(lookup.join_to(spark.range(5), "id"))


def test_task_count_scales_with_input_size(fixed_partitions):
    small, large = (
        estimate_task_count(fixed_partitions.range(num_rows))
        for num_rows in (10, 10**9)
    )
    assert (small, large) == (fixed_partitions.sparkContext.defaultParallelism, 16)


def test_running_total_accumulates_across_partitions(fixed_partitions):
    totals_df = running_total(fixed_partitions.range(1000), "id", F.desc("id"))
    expected = zip(range(999, -1, -1), accumulate(range(999, -1, -1)), [499_500] * 1000)
    assert_rows_equal(totals_df.select("id", "running_total", "grand_total"), expected)


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpointed_df = materialize(spark.range(3))
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_scratch_context_deletes_only_its_own_temp_tables(spark, tmp_path):
    before_df = write_and_read(spark.range(1))
    with scratch(spark):
        [temp_df] = run_concurrently(spark, lambda: write_and_read(spark.range(2)))
        named_df = write_and_read(temp_df, f"{tmp_path}/named")
    after_df = write_and_read(spark.range(3))
    assert [df.count() for df in (before_df, named_df, after_df)] == [1, 2, 3]
    assert "/scratch-" in temp_df.inputFiles()[0] and not list(
        Path(get_shared_dir(spark)).glob("scratch-*")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_unused_columns_are_pruned(spark, data_dir):
    assert "ReadSchema: struct<name:string>" in get_physical_plan(
        profiling.approximate_frequent_names(spark, data_dir)
    )
