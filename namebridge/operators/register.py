"""Identify the companies that are valid link targets, and validate labels against them.

A company is valid if its cleaned name is non-empty and unique. All functions expect ``name_clean`` to be present.
None uses a window partitioned by name, so a name shared by millions of companies causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.plans.joins import salted_join
from namebridge.plans.staging import materialize

NO_MATCH = -1


def group_companies_by_name(companies: DataFrame) -> DataFrame:
    """Return each non-empty cleaned name with its lowest ``company_id`` and its ``company_count``."""
    name_groups = companies.groupBy("name_clean").agg(
        F.expr("min(company_id) AS company_id"),
        F.expr("count_if(name_clean != '') AS company_count"),
    )
    # Filter on the count rather than the name, so predicate pushdown does not make Spark clean every name twice.
    return name_groups.where("company_count > 0")


def valid_companies(companies: DataFrame) -> DataFrame:
    """Return ``company_id`` and ``name_clean`` of the valid companies."""
    return (
        group_companies_by_name(companies)
        .where("company_count = 1")
        .select("company_id", "name_clean")
    )


def with_company_status(companies: DataFrame) -> DataFrame:
    """Add ``status``: 'valid', 'empty', or 'ambiguous' for every company whose cleaned name is duplicated."""
    companies = materialize(companies)
    valid_df = valid_companies(companies).selectExpr("company_id", "'valid' AS status")
    return companies.join(valid_df, "company_id", "left").withColumn(
        "status", F.expr("coalesce(status, if(name_clean = '', 'empty', 'ambiguous'))")
    )


def classify_labels(labelled_records: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return a ``status`` per ``train_index``: 'matchable', or the reason its label cannot be matched."""
    labels = labelled_records.selectExpr("train_index", "company_id AS true_company_id")
    status_lookup = statuses.selectExpr("company_id AS true_company_id", "status")
    status_expr = f"""
        CASE WHEN true_company_id IS NULL THEN 'missing'
             WHEN true_company_id = {NO_MATCH} THEN 'no_match'
             WHEN status IS NULL THEN 'unknown_company'
             WHEN status != 'valid' THEN 'invalid_company'
             ELSE 'matchable' END AS status"""
    return salted_join(labels, status_lookup, "true_company_id", "left").selectExpr(
        "train_index", "true_company_id", status_expr
    )


def find_ambiguous_groups(
    statuses: DataFrame, labelled_records: DataFrame
) -> DataFrame:
    """Summarize each duplicated cleaned name, including the number of labelled records it makes unmatchable."""
    record_counts = labelled_records.groupBy("company_id").agg(
        F.expr("count(*) AS records")
    )
    return (
        statuses.where("status = 'ambiguous'")
        .join(record_counts, "company_id", "left")
        .groupBy("name_clean")
        .agg(
            F.expr("count(*) AS company_count"),
            F.expr("min(company_id) AS first_company_id"),
            F.expr("count(DISTINCT name) AS raw_spellings"),
            F.expr("coalesce(sum(records), 0) AS labelled_records"),
        )
    )


def find_conflicting_labels(labelled_records: DataFrame) -> DataFrame:
    """Return the non-empty cleaned names that have multiple labels, each with its most frequent label."""
    label_counts = (
        labelled_records.where("company_id IS NOT NULL")
        .groupBy("name_clean", "company_id")
        .count()
    )
    return (
        label_counts.groupBy("name_clean")
        .agg(
            F.expr("sum(count) AS records"),
            F.expr("count_if(name_clean != '') AS label_count"),
            F.expr("min_by(company_id, struct(-count, company_id)) AS top_company_id"),
            F.expr("max(count) AS top_records"),
        )
        .where("label_count > 1")
    )
