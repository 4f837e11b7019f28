"""Exact set similarity join: the top-k companies per name among those with a word Jaccard index above 0.5.

Matching names must share more than half of each name's words. Short names (the vast majority) enumerate these
word subsets and use them as join keys. Long names have too many subsets, so they use prefix filtering on their
rarest words instead (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Among companies with the same word count and the same matching words, only the ``k`` lowest ids can reach the
top k through those words. This bounds the join fan-out even for words shared by a very large number of names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.cleaning import words
from namebridge.plans.joins import Measured, materialize_with_size, salted_join
from namebridge.plans.parallel import estimate_task_count, run_concurrently
from namebridge.plans.staging import materialize

MAX_SHORT_NAME_WORDS = 8


def top_k_by_jaccard(
    records: DataFrame, companies: DataFrame, k: int, short: int = MAX_SHORT_NAME_WORDS
) -> DataFrame:
    """Return the top ``k`` companies with ``jaccard`` above 0.5 for each cleaned name, breaking ties by lowest id.

    Names with at most ``short`` distinct words are treated as short. This affects performance, not the result.
    """
    names, companies = run_concurrently(
        records.sparkSession,
        lambda: _build_word_sets(records.select("name_clean").distinct(), "name_clean"),
        lambda: _build_word_sets(
            companies.withColumnRenamed("company_id", "candidate_company_id"),
            "candidate_company_id",
        ),
    )
    pairs = _join_on_subsets(names, companies, k, short).union(
        _join_on_rare_words(names, companies, k, short)
    )
    rank = F.row_number().over(
        Window.partitionBy("name_clean").orderBy(
            F.desc("jaccard"), "candidate_company_id"
        )
    )
    return (
        pairs.where("jaccard > 0.5")
        .groupBy("name_clean", "candidate_company_id")
        .agg(F.expr("max(jaccard) AS jaccard"))
        .select(
            "name_clean",
            "candidate_company_id",
            rank.alias("candidate_rank"),
            "jaccard",
        )
        .where(f"candidate_rank <= {k}")
    )


def _build_word_sets(names: DataFrame, key: str) -> DataFrame:
    repartitioned_df = names.repartition(estimate_task_count(names))
    word_sets = repartitioned_df.select(
        key, F.sort_array(F.array_distinct(words("name_clean"))).alias("words")
    )
    return materialize(word_sets.selectExpr("*", "size(words) AS size"))


def _join_on_subsets(
    names: DataFrame, companies: DataFrame, k: int, short: int
) -> DataFrame:
    """Join short names on word subsets. A pair's score is exact only for the subset containing all shared words."""

    def explode_subsets(word_sets: DataFrame) -> DataFrame:
        return (
            word_sets.where(f"size BETWEEN 1 AND {short}")
            .selectExpr("*", "explode(sequence(1, shiftleft(1, size) - 1)) AS picks")
            .where("2 * bit_count(picks) > size")
            .selectExpr(
                "*",
                "array_join(filter(words, (word, i) -> getbit(picks, i) = 1), ' ') AS subset",
            )
            .drop("words")
        )

    company_subsets = _limit_companies_per_key(
        explode_subsets(companies), "subset", k
    ).select("subset", "candidate_company_id", "company_size")
    return _score_jaccard(
        salted_join(explode_subsets(names), company_subsets, "subset"),
        "bit_count(picks)",
    )


def _join_on_rare_words(
    names: DataFrame, companies: DataFrame, k: int, short: int
) -> DataFrame:
    """Join on rare words when either name is long. A pair's score is exact only for its rarest shared word."""
    names, companies = (
        word_sets.where(f"2 * size > {short + 1}") for word_sets in (names, companies)
    )
    frequencies = materialize_with_size(
        companies.selectExpr("explode(words) AS word").groupBy("word").count()
    )
    company_prefixes = _limit_companies_per_key(
        _explode_rare_words(companies, "candidate_company_id", frequencies), "rest", k
    ).selectExpr(
        f"concat(if(company_size > {short}, 'long ', 'short '), word) AS block",
        "candidate_company_id",
        "company_size",
        "rest AS company_rest",
    )
    block_types_expr = f"if(size > {short}, array('long ', 'short '), array('long '))"
    name_prefixes = _explode_rare_words(names, "name_clean", frequencies).selectExpr(
        "*", f"explode({block_types_expr}) AS kind"
    )
    pairs = salted_join(
        materialize(name_prefixes.selectExpr("*", "concat(kind, word) AS block")),
        company_prefixes,
        "block",
    )
    candidate_pairs = pairs.where(
        "3 * least(size(rest), size(company_rest)) > size + company_size"
    )
    return _score_jaccard(candidate_pairs, "size(array_intersect(rest, company_rest))")


def _explode_rare_words(
    word_sets: DataFrame, key: str, frequencies: Measured
) -> DataFrame:
    """Explode the rarer half of each name's words; ``rest`` holds the word and the name's more frequent words."""
    words_df = frequencies.join_to(
        word_sets.selectExpr(key, "size", "explode(words) AS word"), "word"
    )
    suffix = F.collect_list("word").over(
        Window.partitionBy(key).orderBy(F.desc("count"), "word")
    )
    return words_df.select(key, "size", "word", suffix.alias("rest")).where(
        "2 * size(rest) > size"
    )


def _limit_companies_per_key(companies: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the ``k`` lowest company ids per key and size. Spark also applies this limit map-side before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(key, "size").orderBy("candidate_company_id")
    )
    return (
        companies.withColumn("place", rank)
        .where(f"place <= {k}")
        .withColumnRenamed("size", "company_size")
    )


def _score_jaccard(pairs: DataFrame, overlap_expr: str) -> DataFrame:
    jaccard_expr = f"{overlap_expr} / (size + company_size - {overlap_expr}) AS jaccard"
    return pairs.selectExpr("name_clean", "candidate_company_id", jaccard_expr)
