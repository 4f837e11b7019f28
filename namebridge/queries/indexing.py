"""Jobs that build n-grams, the vocabulary, TF-IDF vectors and the persisted blocking index."""

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import with_clean_name
from namebridge.operators import diagnostics, tfidf
from namebridge.operators.index import BlockingIndex
from namebridge.operators.register import valid_companies
from namebridge.queries.inputs import InputTables, resolve_work_dir


def gram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the character n-grams in each valid company's name.

    A ``gram`` is 3 to 5 characters of a single space-padded word; ``tf`` is its term frequency in the name.
    """
    return tfidf.count_grams(
        valid_companies(InputTables(spark, data_dir).clean_companies()), "company_id"
    )


def gram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n-grams that occur in at least two valid company names, with their inverse document frequencies.

    ``idf`` is ln((1 + number of valid companies) / (1 + ``df``)) + 1.
    """
    return tfidf.fit_vocabulary(InputTables(spark, data_dir).valid_companies())


def source_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source names to L2-normalized TF-IDF vectors using the register's vocabulary.

    Returns one row per record and n-gram. Out-of-vocabulary n-grams are dropped before normalization.
    """
    inputs = InputTables(spark, data_dir)
    return tfidf.compute_unit_vectors(
        with_clean_name(inputs.source()), "test_index", inputs.vocabulary()
    )


def build_blocking_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the register's blocking index for later runs, then reload it and return its vectors.

    The valid companies, the vocabulary and the vectors are published atomically under ``work_dir``/index.
    """
    path = f"{resolve_work_dir(spark, work_dir)}/index"
    BlockingIndex.build(InputTables(spark, data_dir).companies(), path)
    return BlockingIndex.load(spark, path).vectors.frame


def gram_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank n-grams by the record-company comparisons they generate, to size a run and find unselective n-grams.

    Returns one row per n-gram present on both sides. ``cumulative_share`` is the fraction of all comparisons
    generated by n-grams with an equal or higher comparison count.
    """
    inputs = InputTables(spark, data_dir)
    return diagnostics.gram_block_sizes(
        with_clean_name(inputs.source()), inputs.vocabulary()
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vocabulary coverage of each source system's names, to detect drift and foreign scripts.

    Returns one row per source system. ``blind_messages`` have no in-vocabulary n-gram, so they can never be linked.
    """
    inputs = InputTables(spark, data_dir)
    messages = with_clean_name(inputs.messages("source_system"))
    return diagnostics.vocabulary_coverage(
        messages, inputs.vocabulary(), by="source_system"
    )
