"""Learn word-level abbreviations and misspellings of registered company names from labelled records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.functions.cleaning import words
from namebridge.plans.joins import salted_join
from namebridge.plans.staging import materialize


def count_word_rewrites(labelled_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Count records that differ from their company's name by one word, grouped by written and registered word.

    Both inputs need ``company_id`` and ``name_clean``, and the two names must share a word. ``confidence`` is the
    fraction of records containing the written word that show the rewrite; ``in_register`` is the number of companies
    whose name contains the written word.
    """
    distinct_words = F.array_distinct(words("name_clean"))
    registered_df = materialize(
        companies_df.select("company_id", distinct_words.alias("registered"))
    )
    pairs_df = materialize(
        salted_join(
            labelled_df.select("company_id", distinct_words.alias("written")),
            registered_df,
            "company_id",
        )
    )
    rewrites_df = (
        pairs_df.selectExpr(
            "*",
            "array_except(written, registered) AS added",
            "array_except(registered, written) AS lost",
        )
        .where("size(added) = 1 AND size(lost) = 1 AND size(written) > 1")
        .groupBy(
            F.expr("added[0] AS written_word"), F.expr("lost[0] AS registered_word")
        )
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT company_id) AS company_count"),
        )
    )
    word_counts_df = (
        pairs_df.selectExpr("explode(written) AS written_word", "true AS is_record")
        .union(registered_df.selectExpr("explode(registered)", "false"))
        .groupBy("written_word")
        .agg(
            F.expr("count_if(is_record) AS in_records"),
            F.expr("count_if(NOT is_record) AS in_register"),
        )
    )
    return salted_join(
        materialize(rewrites_df), word_counts_df, "written_word"
    ).selectExpr(
        *rewrites_df.columns, "records / in_records AS confidence", "in_register"
    )
