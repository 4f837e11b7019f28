import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from namebridge.llm.mixing import Mixture
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, split_words

SCHEMA = "doc_id bigint, text string, source string"
MIXTURE = Mixture((3, 1, 2), max_epochs=2)


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    # Weights in code point order: B=3, a=1, é=2, null=3. Of the 1500-word budget, B is capped at 20 and null at 380.
    source_sizes = {"B": 10, "a": 400, "é": 400, None: 190}
    docs_df = documents(
        spark,
        [(1, "w " * size, source) for source, size in source_sizes.items()],
        SCHEMA,
    )
    assert_rows_equal(
        MIXTURE.plan(docs_df, [1.5]).select("source", "source_size", "target", "taken"),
        [
            ("B", 10, 20.0, 20),
            ("a", 400, 1100 / 3, 400),
            ("é", 400, 2200 / 3, 800),
            (None, 190, 380.0, 380),
        ],
    )


def test_thresholds_match_hash_sort_and_smaller_mixtures_are_subsets_of_larger_ones(
    spark, without_broadcasts
):
    rng = random.Random(1)
    rows = [
        (doc_id, None, "hot" if doc_id % 5 else "cold", rng.randrange(50))
        for doc_id in range(20_000)
    ]
    mixture = Mixture({"hot": 2, "cold": 1})
    docs_df = documents(
        spark, [*rows, (-1, None, "unlisted", 0)], f"{SCHEMA}, tokens int"
    )
    plan = mixture.plan(docs_df, [0.3, 0.9], F.col("tokens"))
    plan = plan.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 4)
    ).toPandas()
    for _, group in (
        plan[plan["size"] > 0].sort_values("draw").groupby(["share", "source"])
    ):
        full_epochs, remaining_budget = divmod(
            group.target.iloc[0], group["size"].sum()
        )
        in_partial_epoch = (
            group["size"].cumsum() - group["size"] / 2 <= remaining_budget
        )
        assert (group.copies == full_epochs + in_partial_epoch).all()
    copies = plan.pivot(index="doc_id", columns="share", values="copies")
    assert (
        (copies[0.3] <= copies[0.9]).all()
        and copies[0.9].max() == 2
        and copies[0.9][-1] == 0
    )


def test_rows_are_replicated_according_to_plan(spark):
    rows = [
        (doc_id, text, [None, "", "web"][i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs_df = documents(spark, [*rows, (7, None, "wordless")], SCHEMA)
    plan = MIXTURE.plan(docs_df, [1.5]).toPandas()
    mixed_df = MIXTURE.take(docs_df, 1.5)
    assert sorted(plan["size"]) == sorted(
        [0, *(len(split_words(text)) for _, text, _ in rows)]
    )
    assert plan.drop_duplicates("source").target.sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert mixed_df.columns == docs_df.columns
    sampled_sizes = Counter(
        len(split_words(text)) for (text,) in collect_rows(mixed_df.select("text"))
    )
    assert sampled_sizes == Counter(plan["size"].repeat(plan.copies))


def test_empty_input_returns_no_rows(spark):
    assert MIXTURE.take(documents(spark, [], SCHEMA), 1.5).isEmpty()
    assert MIXTURE.plan(documents(spark, [], SCHEMA), [1.5]).isEmpty()
