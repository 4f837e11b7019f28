"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

from namebridge.operators.profiling import find_heavy_hitters, profile_with_sketches
from namebridge.queries import profiling
from tests import brute_force
from tests.helpers import read_rows, collect_rows, write_tables


def test_approximate_name_profile_is_within_error_bounds(spark, data_dir):
    names_by_sender = defaultdict(list)
    for _, _, name, sender, *_ in read_rows(data_dir, "name_feed"):
        names_by_sender[sender].append(name)
    profile = collect_rows(profiling.approximate_name_profile(spark, data_dir))
    assert {row[0]: row[1] for row in profile} == {
        sender: len(names) for sender, names in names_by_sender.items()
    }

    for sender, count, distinct_raw, distinct_clean, *quartiles in profile:
        cleaned = [brute_force.clean(name) for name in names_by_sender[sender]]
        for estimate, values in (
            (distinct_raw, set(names_by_sender[sender]) - {None}),
            (distinct_clean, set(cleaned) - {""}),
        ):
            assert abs(estimate - len(values)) <= max(2, 0.05 * len(values))
        lengths = list(map(len, cleaned))
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in lengths
            assert (
                sum(length < quartile for length in lengths) / count
                <= probability + 0.01
            )
            assert (
                sum(length <= quartile for length in lengths) / count
                >= probability - 0.01
            )


def test_approximate_frequent_names_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        brute_force.clean(row[2]) for row in read_rows(data_dir, "name_feed")
    )
    total = counts.total()
    heavy_hitters = collect_rows(profiling.approximate_frequent_names(spark, data_dir))
    assert {
        name for name, count in counts.items() if name and count >= 0.002 * total
    } <= {name for name, _, _ in heavy_hitters}
    for name, estimate, row_count in heavy_hitters:
        assert name and row_count == total
        assert (
            counts[name] >= 0.001 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )


def test_estimates_are_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "if(id % 500 = 0, 'often', if(id % 1100 = 1, 'seldom', if(id % 3 = 0, '', string(id))))"
    df = (
        spark.range(600_000)
        .selectExpr("0 AS sender", f"{name_expr} AS name")
        .selectExpr("*", "name AS name_clean")
    )
    [(frequent_name, estimate, total)] = collect_rows(find_heavy_hitters(df))
    assert (frequent_name, total) == ("often", 600_000) and abs(estimate - 1200) <= 600
    assert (
        abs(
            profile_with_sketches(df, "sender").first().distinct_raw
            / df.select("name").distinct().count()
            - 1
        )
        < 0.05
    )


def test_empty_feed_has_no_frequent_names(spark, tmp_path):
    assert profiling.approximate_frequent_names(spark, write_tables(tmp_path)).isEmpty()
