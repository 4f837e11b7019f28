"""Diagnostic reports for indexes and links: block sizes, vocabulary coverage, error causes and company aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.operators.costs import Costs, with_outcome
from namebridge.operators.register import NO_MATCH
from namebridge.operators.tfidf import GramSettings
from namebridge.plans.joins import Measured, salted_join
from namebridge.plans.ordering import running_total
from namebridge.plans.parallel import estimate_task_count
from namebridge.plans.staging import materialize


def gram_block_sizes(
    records: DataFrame, vocabulary: Measured, grams: GramSettings = GramSettings()
) -> DataFrame:
    """Count the record-company ``comparisons`` that each n-gram would generate in a naive join.

    ``cumulative_share`` is the fraction of all comparisons that come from n-grams at least as expensive.
    """
    gram_counts = (
        records.select(
            F.explode(F.array_distinct(grams.of("name_clean"))).alias("gram")
        )
        .groupBy("gram")
        .count()
    )
    blocks = materialize(
        gram_counts.join(vocabulary.frame, "gram").selectExpr(
            "gram",
            "df AS company_count",
            "count AS record_count",
            "df * count AS comparisons",
        )
    )
    totals_by_size = blocks.groupBy("comparisons").agg(
        F.expr("sum(comparisons) AS total")
    )
    running_totals = running_total(totals_by_size, "total", F.desc("comparisons"))
    return salted_join(
        blocks,
        running_totals.selectExpr(
            "comparisons", "running_total / grand_total AS cumulative_share"
        ),
        "comparisons",
    ).select(*blocks.columns, "cumulative_share")


def vocabulary_coverage(
    messages: DataFrame,
    vocabulary: Measured,
    by: str,
    grams: GramSettings = GramSettings(),
) -> DataFrame:
    """Count, per group, the in-vocabulary n-gram occurrences and the rows with no in-vocabulary n-gram."""
    message_counts = materialize(messages.groupBy(by, "name_clean").count())
    distinct_names = (
        message_counts.select("name_clean")
        .distinct()
        .repartition(estimate_task_count(messages))
    )
    name_coverage = (
        vocabulary.join_to(
            distinct_names.withColumn("gram", F.explode(grams.of("name_clean"))),
            "gram",
            "left",
        )
        .groupBy("name_clean")
        .agg(F.expr("count(*) AS grams"), F.expr("count(df) AS known"))
    )
    return (
        salted_join(message_counts, name_coverage, "name_clean", "left")
        .fillna(0, ["grams", "known"])
        .groupBy(by)
        .agg(
            F.expr("sum(count) AS messages"),
            F.expr("sum(count * grams) AS grams"),
            F.expr("sum(count * known) AS known_grams"),
            F.expr("try_divide(sum(count * known), sum(count * grams)) AS coverage"),
            F.expr("sum(if(known = 0, count, 0)) AS blind_messages"),
        )
    )


def attribute_error_causes(
    outcomes: DataFrame, labels: DataFrame, threshold: float, costs: Costs = Costs()
) -> DataFrame:
    """Attribute the cost of similarity linking errors to the first step that failed for each record.

    ``outcomes`` is the output of ``compute_blocking_outcomes`` and ``labels`` is the output of ``classify_labels``.
    """
    cause_expr = """
        CASE WHEN status != 'matchable' THEN status
             WHEN true_rank IS NULL THEN 'blocking'
             WHEN true_rank > 1 THEN 'ranking'
             ELSE 'threshold' END AS cause"""
    return (
        with_outcome(outcomes, "tfidf_similarity", threshold)
        .where("outcome IN ('fp', 'fn')")
        .join(labels.select("train_index", "status"), "train_index")
        .groupBy(F.expr("outcome AS error"), F.expr(cause_expr))
        .agg(F.expr("count(*) AS records"))
        .selectExpr(
            "*",
            f"records * if(error = 'fp', {costs.wrong_link}, {costs.missed_link}) AS cost",
        )
    )


def aggregate_company_aliases(links: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate links by company. ``links`` has one row per record, with its ``spelling`` and ``source_system``."""
    link_stats = materialize(
        links.where(f"company_id != {NO_MATCH}")
        .groupBy("company_id", "spelling", "source_system")
        .agg(
            F.expr("count(*) AS records"), F.expr("min(tfidf_similarity) AS similarity")
        )
    )
    source_counts = link_stats.groupBy("company_id").agg(
        F.expr("count(DISTINCT source_system) AS senders")
    )
    spelling_stats = (
        link_stats.groupBy("company_id", "spelling")
        .agg(F.expr("sum(records) AS records"), F.expr("min(similarity) AS similarity"))
        .groupBy("company_id")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(*) AS spellings"),
            F.expr("min_by(spelling, struct(-records, spelling)) AS top_spelling"),
            F.expr("min(similarity) AS min_similarity"),
        )
    )
    return (
        spelling_stats.join(source_counts, "company_id")
        .join(register.withColumnRenamed("name", "company_name"), "company_id")
        .select(
            "company_id",
            "company_name",
            "records",
            "spellings",
            "senders",
            "top_spelling",
            "min_similarity",
        )
    )
