"""Jobs that profile the input data before training."""

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import with_clean_name
from namebridge.operators import profiling
from namebridge.plans.parallel import repartition_small_scan
from namebridge.queries.inputs import RECORD_KEYS, InputTables, union_by_origin

PROFILED_KEYS = RECORD_KEYS | {"name_feed": "test_index"}


def profile_companies(
    spark: SparkSession, data_dir: str, companies_file: str | None = None
) -> DataFrame:
    """Profile the register, or a pipe-delimited register file, for missing, duplicate, short and numbered names.

    Returns a single row. ``surplus_*`` counts the duplicate rows after the first for each name, and ``single_*``
    counts the names that occur exactly once.
    """
    return profiling.profile_register(
        InputTables(spark, data_dir).clean_companies(companies_file)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the register and the name tables.

    Returns one row per table and column. Blank strings and placeholders such as 'NULL' do not count as null.
    """
    inputs = InputTables(spark, data_dir)
    return union_by_origin(
        {table: profiling.count_nulls(inputs.table(table)) for table in PROFILED_KEYS}
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's key is unique, since duplicate keys multiply candidate pairs.

    Returns one row per table. ``conflicting_keys`` counts the harmful cases: duplicate keys with different names.
    """
    inputs = InputTables(spark, data_dir)
    return union_by_origin(
        {
            table: profiling.profile_key_uniqueness(inputs.table(table), key)
            for table, key in PROFILED_KEYS.items()
        }
    )


def repeated_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 companies with a duplicate raw name.

    Rows are ordered by name and id. ``name_count`` counts all companies with that name, including any beyond the limit.
    """
    return profiling.find_duplicate_name_rows(
        InputTables(spark, data_dir).table("companies")
    )


def name_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of company name lengths before and after cleaning.

    Returns one row per ``form`` ('raw' or 'clean'), with mean, sample standard deviation, min, max and exact quartiles.
    """
    return profiling.length_stats(InputTables(spark, data_dir).clean_companies())


def clean_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of cleaned company name lengths with 30 equal-width bins.

    Empty bins are included. Each bin includes its lower bound, and the last also includes its upper bound.
    """
    return profiling.length_histogram(InputTables(spark, data_dir).clean_companies())


def word_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word count distribution of company names before and after cleaning.

    Returns one row for each of the 15 smallest word counts that occur.
    """
    return profiling.word_count_distribution(
        InputTables(spark, data_dir).clean_companies()
    )


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw company names and the 20 most frequent cleaned ones.

    Ties are broken by name in ascending order. The empty cleaned name is included.
    """
    return profiling.find_frequent_names(InputTables(spark, data_dir).clean_companies())


def name_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select example companies for manual inspection: the first rows, very short names and names with digits.

    The samples contain the 5, 10 and 20 rows with the lowest ids, respectively.
    """
    return with_clean_name(
        profiling.select_name_examples(InputTables(spark, data_dir).table("companies"))
    )


def approximate_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed per source system using sketches, in a single scan regardless of feed size.

    ``row_count`` is exact; the distinct counts of raw and cleaned names and the length quartiles are approximate.
    """
    feed = repartition_small_scan(
        InputTables(spark, data_dir).table("name_feed", "source_system", "name")
    )
    return profiling.profile_with_sketches(with_clean_name(feed), "source_system")


def approximate_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleaned names that make up at least 0.2% of the feed, where a wrong link has the most impact.

    Duplicate rows are counted. The error in ``estimated_rows`` is less than 0.05% of ``total_rows``.
    """
    return profiling.find_heavy_hitters(
        with_clean_name(
            repartition_small_scan(
                InputTables(spark, data_dir).table("name_feed", "name")
            )
        )
    )
