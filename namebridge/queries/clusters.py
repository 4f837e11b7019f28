"""Jobs that detect near-duplicates and cluster companies and records by name."""

from pyspark.sql import DataFrame, SparkSession

from namebridge.operators import clusters
from namebridge.operators.decisions import SIMILARITY_THRESHOLD, SimilarityLinker
from namebridge.operators.index import BlockingIndex, clean_records
from namebridge.operators.register import NO_MATCH, valid_companies
from namebridge.operators.tfidf import GramSettings, fit_vocabulary
from namebridge.plans.joins import materialize_with_size
from namebridge.plans.staging import materialize
from namebridge.queries.inputs import InputTables

DUPLICATE_SIMILARITY = 0.8
# For shorter names, a single-character edit is too large a change to propagate a link across.
MIN_CHAIN_LENGTH = 8


def near_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of valid companies whose names are similar enough to cause incorrect links.

    Returns one row per pair with a similarity of at least 0.8, with the lower id first.
    """
    return BlockingIndex.fit(InputTables(spark, data_dir).companies()).similar_pairs(
        DUPLICATE_SIMILARITY
    )


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into connected components of identical or very similar names, as merge candidates.

    Returns one row per company, including ambiguous ones. ``cluster_id`` is the lowest company id in the cluster.
    """
    companies = clean_records(InputTables(spark, data_dir).companies())
    vocabulary = materialize_with_size(
        fit_vocabulary(materialize_with_size(valid_companies(companies)))
    )
    clustered = clusters.cluster_by_name(
        companies, "company_id", DUPLICATE_SIMILARITY, vocabulary=vocabulary
    )
    return clustered.select("company_id", "cluster_id", "cluster_size")


def unmatched_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched source records by name similarity, to propose companies missing from the register.

    Returns one row per unmatched record with a non-empty name. ``proposed_name`` is its cluster's most frequent name.
    """
    inputs = InputTables(spark, data_dir)
    index, records = inputs.index_and(inputs.source)
    links = SimilarityLinker(index, near_misses=False).link_cleaned(records)
    unmatched = materialize(
        links.where(f"company_id = {NO_MATCH} AND name_clean != ''").select(
            records.columns
        )
    )
    clustered = clusters.cluster_by_name(
        unmatched, "test_index", SIMILARITY_THRESHOLD, GramSettings(min_df=1)
    )
    return clustered.select("test_index", "cluster_id", "cluster_size", "proposed_name")


def propagate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest companies for unmatched names by propagating links along chains of single-character edits.

    Returns one row per distinct cleaned name of at least eight characters, with its number of ``hops``.
    ``company_id`` is -1 if the nearest linked names have conflicting companies, or if none is reachable.
    """
    inputs = InputTables(spark, data_dir)
    raw_names = inputs.table("source_names", "name").union(
        inputs.table("name_feed", "name")
    )
    index, cleaned = inputs.index_and(raw_names.distinct)
    names = materialize(
        cleaned.where(f"length(name_clean) >= {MIN_CHAIN_LENGTH}").distinct()
    )
    return clusters.propagate_links(names, SimilarityLinker(index, near_misses=False))
