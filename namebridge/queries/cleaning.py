"""Jobs that clean names and validate the company register and the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.functions.cleaning import (
    Cleaning,
    normalize,
    with_clean_name,
    remove_single_char_words,
    words,
)
from namebridge.operators import profiling, register, rewrites
from namebridge.plans.parallel import repartition_small_scan, run_concurrently
from namebridge.plans.staging import materialize
from namebridge.queries.inputs import InputTables, resolve_work_dir
from namebridge.sources.versions import Versions


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, accents, initials, punctuation and whitespace in the three name tables.

    Returns ``name_norm``, keyed by source table (``origin``) and ``record_id``.
    """
    return (
        InputTables(spark, data_dir)
        .all_names()
        .select("origin", "record_id", normalize("name").alias("name_norm"))
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned name used for linking: normalized, with legal forms removed.

    'Straßel & Co. KG' becomes 'strassel co'. If nothing remains, ``name_clean`` is an empty string, never null.
    """
    return with_clean_name(InputTables(spark, data_dir).all_names())


def drop_single_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stricter cleaning that also removes single-character words, and count the words removed.

    Names that consist only of single-character words are left unchanged.
    """
    strict_names = clean_names(spark, data_dir).withColumn(
        "name_strict", remove_single_char_words("name_clean")
    )
    dropped_count = F.size(words("name_clean")) - F.size(words("name_strict"))
    return strict_names.select(
        "origin", "record_id", "name_strict", dropped_count.alias("dropped_words")
    )


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``name_ascii``, cleaned with all scripts transliterated to ASCII, alongside the default cleaned name.

    Alphabets and syllabaries are transliterated phonetically. Currency symbols are replaced by their currency code,
    and ideographs by their code point.
    """
    return clean_names(spark, data_dir).withColumn(
        "name_ascii", Cleaning(transliterate=True)("name")
    )


def validate_companies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the register and write valid and invalid (empty or ambiguous name) companies to separate tables.

    Returns the union of both tables: every company with its ``name_clean`` and ``status``.
    """
    statuses = materialize(
        register.with_company_status(InputTables(spark, data_dir).clean_companies())
    )
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/register"
    ).publish() as version:
        valid, invalid = run_concurrently(
            spark,
            lambda: version.write_table("valid", statuses.where("status = 'valid'")),
            lambda: version.write_table("invalid", statuses.where("status != 'valid'")),
        )
    return valid.frame.union(invalid.frame).drop("name")


def ambiguous_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned names shared by multiple companies, and count the labelled records that reference them.

    Those records cannot be linked correctly. If ``raw_spellings`` is 1, the collision was not caused by cleaning.
    """
    inputs = InputTables(spark, data_dir)
    return register.find_ambiguous_groups(
        register.with_company_status(inputs.clean_companies()),
        inputs.table("labelled_names"),
    )


def legal_form_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each legal form is removed, and how often that may strip part of the actual name.

    Returns one row per legal form. ``not_last`` counts the companies where it occurs before the last word, and
    ``emptied`` counts those whose cleaned name is empty.
    """
    return profiling.legal_form_usage(InputTables(spark, data_dir).companies())


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each labelled record by whether it can be linked to its labelled company at all.

    ``status`` is 'matchable', or the reason it is not: 'missing', 'no_match', 'unknown_company' or 'invalid_company'.
    """
    inputs = InputTables(spark, data_dir)
    statuses = register.with_company_status(inputs.clean_companies().drop("name"))
    return register.classify_labels(inputs.table("labelled_names"), statuses)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned names with conflicting labels, which cause unavoidable errors for a name-only linker.

    Returns one row per name, with its most frequent label in ``top_company_id``. -1 counts as a label; null does not.
    """
    return register.find_conflicting_labels(
        with_clean_name(
            repartition_small_scan(InputTables(spark, data_dir).table("labelled_names"))
        )
    )


def word_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abbreviations and misspellings of registered words in the labelled names, to improve cleaning.

    Returns one row per ``written_word`` and ``registered_word``. A rewrite is safe to apply if its ``confidence`` is
    high and the written word rarely occurs in the register (``in_register``).
    """
    inputs = InputTables(spark, data_dir)
    return rewrites.count_word_rewrites(
        with_clean_name(repartition_small_scan(inputs.table("labelled_names"))),
        inputs.clean_companies(),
    )
