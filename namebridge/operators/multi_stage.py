"""Multi-stage blocking: each candidate generation stage improves recall by finding matches the others miss."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.operators.edit_join import top_k_by_edit_distance
from namebridge.operators.index import CANDIDATES, BlockingIndex
from namebridge.operators.overlap_join import top_k_by_jaccard
from namebridge.plans.joins import salted_join
from namebridge.plans.parallel import run_concurrently

STAGES = 4


def generate_multi_stage_candidates(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Generate candidate pairs by (1) exact name match, (2) TF-IDF, (3) edit distance and (4) token overlap.

    Pairs are deduplicated; ``stages`` lists the stages that produced each pair and ``first_stage`` is the earliest.
    """
    companies = index.companies.frame
    exact_matches = companies.join(
        records.select("name_clean").distinct(), "name_clean"
    )
    stage_fns = (
        lambda: exact_matches.withColumnRenamed("company_id", "candidate_company_id"),
        lambda: index.nearest(records, k),
        lambda: top_k_by_edit_distance(records, companies, k),
        lambda: top_k_by_jaccard(records, companies, k),
    )
    stage_dfs = (
        pairs.selectExpr("name_clean", "candidate_company_id", f"{stage} AS stage")
        for stage, pairs in enumerate(
            run_concurrently(records.sparkSession, *stage_fns), start=1
        )
    )
    candidates = (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("name_clean", "candidate_company_id")
        .agg(
            F.expr("min(stage) AS first_stage"),
            F.expr("bit_or(shiftleft(1, stage)) AS stages"),
        )
        .withColumn(
            "stages",
            F.expr(
                f"filter(sequence(1, {STAGES}), stage -> getbit(stages, stage) = 1)"
            ),
        )
    )
    return salted_join(records, candidates, "name_clean")


def compute_stage_gains(pairs: DataFrame, matchable_count: int) -> DataFrame:
    """Return each stage's pair count, new pair count, and cumulative true matches and recall.

    ``pairs`` holds the multi-stage candidates for labelled records, with a ``match`` column.
    """
    pair_counts = pairs.groupBy("stages", "first_stage").agg(
        F.expr("count(*) AS pairs"), F.expr("sum(match) AS matches")
    )
    return (
        pair_counts.union(pairs.sparkSession.sql("SELECT array(1), 1, 0L, 0L"))
        .withColumn("stage", F.expr(f"explode(sequence(1, {STAGES}))"))
        .groupBy("stage")
        .agg(
            F.expr("sum(if(array_contains(stages, stage), pairs, 0)) AS stage_pairs"),
            F.expr("sum(if(first_stage = stage, pairs, 0)) AS new_pairs"),
            F.expr("sum(if(first_stage <= stage, matches, 0)) AS found"),
        )
        .selectExpr("*", f"try_divide(found, {matchable_count}) AS recall")
    )
