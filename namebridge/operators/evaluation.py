"""Evaluation metrics: blocking recall, ROC AUC and probability calibration."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.tallies import SCORE_SCALE, wins_by_bucket
from namebridge.operators.candidates import LABELLED_COLUMNS, generate_candidates
from namebridge.operators.index import CANDIDATES, BlockingIndex
from namebridge.operators.register import NO_MATCH
from namebridge.plans.joins import salted_join
from namebridge.plans.parallel import assign_merge_group, get_max_parallelism
from namebridge.plans.staging import materialize, write_and_read

# Scores are sorted in buckets of at most 2 ** 16 values.
BUCKET_BITS = 16
ROC_AUC_EXPR = "try_divide(wins, double(positives) * negatives) AS roc_auc"


def with_true_company(records: DataFrame, index: BlockingIndex) -> DataFrame:
    """Add ``matchable`` (whether the label is a valid company) and that company's ``g_name_clean``."""
    companies = index.companies.renamed(
        company_id="true_company_id", name_clean="g_name_clean"
    )
    is_matchable = F.expr(f"g_name_clean IS NOT NULL AND true_company_id != {NO_MATCH}")
    return companies.join_to(records, "true_company_id", "left").withColumn(
        "matchable", is_matchable
    )


def compute_blocking_outcomes(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES, floor: float = 0.0
) -> DataFrame:
    """Summarize the candidates of each labelled record, with one row per record.

    Adds the columns of ``with_true_company``, the number of ``candidates``, the true company's ``true_rank``
    among them (null if it is missing), and the best candidate with its similarity.

    All values are exact, but candidates ranked below the true company are expensive to search and are only counted.
    If the true company is not ranked first, finding the best candidate takes a second search, which runs only if its
    columns are read. Set ``floor`` to limit that search; best candidates it would find below ``floor`` are then null.
    """
    ranked = write_and_read(_with_true_rank(records, index, k))
    best_candidates = index.nearest(
        ranked.where("candidates > 0 AND NOT true_rank <=> 1"), 1, floor
    ).drop("candidate_rank")
    best_cols = {
        "candidate_company_id": F.expr(
            "if(true_rank = 1, true_company_id, candidate_company_id)"
        ),
        "tfidf_similarity": F.expr(
            "if(true_rank = 1, company_similarity, tfidf_similarity)"
        ),
    }
    return (
        salted_join(ranked, best_candidates, "name_clean", "left", unique=True)
        .withColumns(best_cols)
        .drop("company_similarity")
    )


def _with_true_rank(records: DataFrame, index: BlockingIndex, k: int) -> DataFrame:
    """Add the rank of each record's true company, searching once per distinct name and company."""
    company_exprs = (
        "if(matchable, true_company_id, NULL) AS company_id",
        "if(matchable, g_name_clean, NULL) AS g_name_clean",
    )
    pair_key = F.expr(
        f"concat_ws(' ', if(matchable, true_company_id, {NO_MATCH}), name_clean)"
    )
    labelled = materialize(
        with_true_company(records, index).withColumn("_pair", pair_key)
    )
    ranks = index.standings(
        labelled.selectExpr("_pair", "name_clean", *company_exprs).distinct(),
        "_pair",
        k,
    )
    return (
        salted_join(labelled, ranks, "_pair")
        .drop("_pair")
        .withColumnRenamed("company_rank", "true_rank")
    )


def blocking_recall(outcomes: DataFrame) -> DataFrame:
    """Return one row: ``records``, ``matchable``, ``pairs``, ``found`` and ``recall`` (null if none is matchable)."""
    return outcomes.selectExpr(
        "count(*) AS records",
        "count_if(matchable) AS matchable",
        "coalesce(sum(candidates), 0) AS pairs",
        "count(true_rank) AS found",
    ).selectExpr("*", "try_divide(found, matchable) AS recall")


def recall_by_candidate_count(
    outcomes: DataFrame, max_k: int = CANDIDATES
) -> DataFrame:
    """Return ``pairs``, ``found`` and ``recall`` for each candidate count ``k`` up to ``max_k``."""
    outcome_counts = outcomes.groupBy("candidates", "true_rank", "matchable").agg(
        F.expr("count(*) AS records")
    )
    zero_count_row = outcomes.sparkSession.sql("SELECT 0, NULL, false, 0L")
    return (
        outcome_counts.union(zero_count_row)
        .withColumn("k", F.expr(f"explode(sequence(1, {max_k}))"))
        .groupBy("k")
        .agg(
            F.expr("sum(least(candidates, k) * records) AS pairs"),
            F.expr("sum(if(true_rank <= k, records, 0)) AS found"),
            F.expr("sum(if(matchable, records, 0)) AS matchable"),
        )
        .selectExpr("k", "pairs", "found", "try_divide(found, matchable) AS recall")
    )


def estimate_recall(
    labelled: DataFrame,
    index: BlockingIndex,
    size: int,
    k: int = CANDIDATES,
    seed: int = 42,
) -> DataFrame:
    """Estimate recall from ``size`` matchable records, sampled uniformly by a seeded hash of their ids."""
    matchable = with_true_company(labelled.selectExpr(*LABELLED_COLUMNS), index).where(
        "matchable"
    )
    sort_keys = F.xxhash64("train_index", F.lit(seed)), "train_index"
    group_rank = F.row_number().over(Window.partitionBy("_group").orderBy(*sort_keys))
    top_per_group = (
        matchable.select("*", assign_merge_group())
        .withColumn("_place", group_rank)
        .where(F.col("_place") <= size)
    )
    sample = index.clean(
        top_per_group.orderBy(*sort_keys).limit(size).select(matchable.columns)
    )
    population_size = matchable.count()
    return (
        generate_candidates(sample, index, k)
        .selectExpr("count_if(candidate_company_id = true_company_id) AS found")
        .selectExpr(
            f"{population_size}L AS matchable",
            f"{min(size, population_size)}L AS sampled",
            "found",
        )
        .selectExpr("*", "try_divide(found, sampled) AS recall")
    )


def blocking_misses(outcomes: DataFrame, index: BlockingIndex) -> DataFrame:
    """Return the matchable records whose true company is not a candidate, with their similarity and the cause."""
    columns = "train_index", "true_company_id", "name_clean", "g_name_clean"
    missed = outcomes.where("matchable AND true_rank IS NULL").select(*columns)
    missed = materialize(
        missed.withColumn("pair", F.concat_ws(" ", "true_company_id", "name_clean"))
    )
    pairs = materialize(missed.select("pair", "name_clean", "g_name_clean").distinct())
    # Vectorize the company name once per pair to avoid a skewed join on companies with many misspellings.
    true_names = pairs.selectExpr("pair", "g_name_clean AS name_clean")
    true_weights = index.vectorize(true_names, "pair").withColumnRenamed(
        "weight", "true_weight"
    )
    similarities = (
        index.vectorize(pairs, "pair")
        .join(true_weights.hint("merge"), ["pair", "gram"], "left")
        .groupBy("pair")
        .agg(F.expr("round(coalesce(sum(weight * true_weight), 0D), 9) AS similarity"))
    )
    cause_expr = """
        CASE WHEN name_clean = '' THEN 'empty_name'
             WHEN similarity IS NULL THEN 'no_known_gram'
             WHEN similarity = 0 THEN 'no_shared_gram'
             ELSE 'outranked' END AS cause"""
    return salted_join(missed, similarities, "pair", "left").selectExpr(
        "train_index",
        "true_company_id",
        "name_clean AS s_name_clean",
        "g_name_clean",
        "coalesce(similarity, 0D) AS true_similarity",
        cause_expr,
    )


def roc_auc(pairs: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact ``roc_auc`` of a score against ``match``, counting ties as half; null if a class is missing.

    Also returns the ``positives`` and ``negatives`` counts and the mean scores ``mean_match`` and ``mean_other``.
    To avoid a global sort, positives are compared with lower-scoring negatives in their own bucket and then with
    all negatives in lower buckets. The score resolution bounds the size of both windows.
    """
    score_stats = (
        pairs.groupBy(
            *by, F.expr(f"bigint(rint({score_col} * {SCORE_SCALE}D)) AS units")
        )
        .agg(
            F.expr("count_if(match = 1) AS positives"),
            F.expr("count_if(match = 0) AS negatives"),
            F.expr(f"sum({score_col} * match) AS match_total"),
            F.expr(f"sum({score_col} * (1 - match)) AS other_total"),
        )
        .selectExpr(
            "*",
            "positives / 2 * negatives AS wins",
            f"shiftright(units, {BUCKET_BITS}) AS bucket",
        )
    )
    sum_cols = "match_total", "other_total"
    return _merge(
        _merge(score_stats, "units", [*by, "bucket"], *sum_cols),
        "bucket",
        by,
        *sum_cols,
    ).selectExpr(
        *by,
        "positives",
        "negatives",
        "try_divide(match_total, positives) AS mean_match",
        "try_divide(other_total, negatives) AS mean_other",
        ROC_AUC_EXPR,
    )


def roc_auc_from_histograms(histograms: DataFrame, by: str) -> DataFrame:
    """Like ``roc_auc`` without the means, for score histograms pre-aggregated in the scoring tasks.

    ``by`` must be an integer column. Shuffles one row per task and bucket instead of one per score.
    """
    schema = (
        f"{by} bigint, bucket bigint, positives bigint, negatives bigint, wins double"
    )
    partitioned = histograms.repartition(
        get_max_parallelism(histograms.sparkSession), by, "bucket"
    ).sortWithinPartitions(by, "bucket")
    buckets = partitioned.mapInArrow(partial(wins_by_bucket, by), schema)
    return _merge(buckets, "bucket", [by]).selectExpr(
        by, "positives", "negatives", ROC_AUC_EXPR
    )


def _merge(
    groups: DataFrame, order_col: str, group_cols: Sequence[str], *extra_sum_cols: str
) -> DataFrame:
    """Sum partial AUC statistics, adding to ``wins`` each positive-negative pair whose negative has a lower ``order_col``."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_negatives = F.coalesce(F.sum("negatives").over(preceding_window), F.lit(0))
    with_wins = groups.withColumn(
        "wins", F.col("wins") + F.expr("double(positives)") * lower_negatives
    )
    sum_cols = ("positives", "negatives", "wins", *extra_sum_cols)
    return with_wins.groupBy(*group_cols).agg(
        *(F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in sum_cols)
    )


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean ``match_prob`` with the observed match rate in equal-width probability bins."""
    pairs = scored.selectExpr(
        f"int(least(floor({bins} * match_prob), {bins - 1})) AS bin",
        "match",
        "match_prob",
    )
    all_bins = scored.sparkSession.range(0, bins, numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    return (
        pairs.union(all_bins)
        .groupBy("bin")
        .agg(
            F.expr("count(match) AS pairs"),
            F.expr("count_if(match = 1) AS matches"),
            # Clamp the mean: floating-point error can push the mean of equal values outside their range and bin.
            F.expr(
                "least(greatest(avg(match_prob), min(match_prob)), max(match_prob)) AS mean_prob"
            ),
            F.expr("avg(match) AS match_rate"),
        )
    )
