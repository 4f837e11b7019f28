"""Data profiling for name tables before training. Each profile is a scan plus an aggregation with map-side combine.

Inputs have the raw ``name`` and, for profiles that report on it, ``name_clean``. Lengths are in code points.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.cleaning import LEGAL_FORMS, normalize, words
from namebridge.plans.ordering import top_n_rows
from namebridge.plans.parallel import assign_merge_group
from namebridge.plans.staging import materialize

NAME_FORMS = ("raw", "clean")
IS_SHORT = "length(name) <= 3"
HAS_DIGIT = r"name RLIKE r'\p{Nd}'"


def _unpivot_name_forms(df: DataFrame) -> DataFrame:
    """Unpivot ``name`` and ``name_clean`` into ``form`` ('raw' or 'clean') and ``value`` columns."""
    return df.selectExpr(
        "inline(array(('raw' AS form, name AS value), ('clean' AS form, name_clean AS value)))"
    )


def profile_register(companies: DataFrame) -> DataFrame:
    """Return a one-row summary of missing, duplicate, unique, very short and digit-containing names."""
    companies = materialize(companies)
    totals = companies.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT company_id) AS distinct_ids",
        "count_if(name IS NULL) AS null_names",
        "count_if(name_clean = '') AS empty_clean_names",
        f"count_if({IS_SHORT}) AS short_names",
        f"avg(int({HAS_DIGIT})) AS digit_share",
    )
    value_counts = _unpivot_name_forms(companies).groupBy("form", "value").count()
    duplicate_stats = value_counts.selectExpr(
        *(
            f"coalesce(sum(if(form = '{form}', count - 1, 0)), 0) AS surplus_{form}"
            for form in NAME_FORMS
        ),
        *(
            f"count_if(form = '{form}' AND count = 1 AND value IS NOT NULL) AS single_{form}"
            for form in NAME_FORMS
        ),
    )
    columns = [*totals.columns[:4], *duplicate_stats.columns, *totals.columns[4:]]
    return totals.unionByName(duplicate_stats, allowMissingColumns=True).selectExpr(
        *(f"max({c}) AS {c}" for c in columns)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column, with ``place`` ranking the columns by descending null count."""
    null_counts = df.select(
        *(F.count_if(F.isnull(column)).alias(column) for column in df.columns)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("null_count"), "column_name"))
    return null_counts.unpivot([], None, "column_name", "null_count").withColumn(
        "place", rank
    )


def profile_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of duplicate keys and how many of them have conflicting names."""
    key_name_counts = df.groupBy(key, "name").count()
    key_stats = key_name_counts.groupBy(key).agg(
        F.expr("sum(count) AS rows"), F.expr("count(*) AS names")
    )
    return key_stats.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        f"count({key}) AS distinct_keys",
        "count_if(rows > 1) AS repeated_keys",
        "count_if(names > 1) AS conflicting_keys",
        "coalesce(max(rows), 0) AS max_rows_per_key",
    )


def find_duplicate_name_rows(companies: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` companies with a duplicate raw name, ordered by name and id. Nulls compare equal."""
    name_counts = companies.groupBy(F.col("name").alias("repeated")).agg(
        F.expr("count(*) AS name_count")
    )
    duplicate_names = (
        name_counts.where("name_count > 1")
        .orderBy(F.asc_nulls_last("repeated"))
        .limit(limit)
    )
    duplicate_rows = companies.join(
        F.broadcast(duplicate_names), F.expr("name <=> repeated")
    )
    top_rows = top_n_rows(duplicate_rows, limit, F.asc_nulls_last("name"), "company_id")
    return top_rows.select("place", "company_id", "name", "name_count")


def length_stats(df: DataFrame) -> DataFrame:
    """Return length statistics for raw and cleaned names. Quartiles are exact, computed from per-length counts."""
    length_counts = (
        _unpivot_name_forms(df)
        .groupBy("form", F.length("value").alias("length"))
        .count()
    )
    placeholder_rows = df.sparkSession.sql(
        "VALUES ('raw', NULL, 0L), ('clean', NULL, 0L)"
    )
    aggregates = (
        length_counts.union(placeholder_rows)
        .groupBy("form")
        .agg(
            F.expr("sum(if(length IS NULL, 0, count)) AS name_count"),
            F.expr("sum(double(length) * count) AS total"),
            F.expr("sum(double(length) * length * count) AS squares"),
            F.expr("min(length) AS min_length"),
            F.expr("percentile(length, array(0.25, 0.5, 0.75), count) AS quartiles"),
            F.expr("max(length) AS max_length"),
        )
    )
    return aggregates.selectExpr(
        "form",
        "name_count",
        "try_divide(total, name_count) AS mean_length",
        "sqrt(try_divide(abs(squares - total * try_divide(total, name_count)), name_count - 1)) AS std_length",
        "min_length",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
        "max_length",
    )


def length_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    """Return an equal-width histogram of cleaned name lengths from min to max. The last bin includes the max."""
    length_counts = materialize(
        df.groupBy(F.expr("bigint(length(name_clean)) AS length")).count()
    )
    low, high = length_counts.selectExpr("min(length)", "max(length)").first()
    empty_bins = df.sparkSession.range(
        0, 0 if low is None else bins, numPartitions=1
    ).selectExpr("id", "0L")
    # Double the lengths to stay in integer arithmetic, even when a single-value range is padded by 0.5 on each side.
    start, span = (
        (2 * (low or 0) - 1, 2) if low == high else (2 * low, 2 * (high - low))
    )
    return (
        length_counts.selectExpr(
            f"least((2 * length - ({start})) * {bins} DIV {span}, {bins - 1}) AS below",
            "count",
        )
        .union(empty_bins)
        .groupBy("below")
        .agg(F.expr("sum(count) AS company_count"))
        .selectExpr(
            "int(below + 1) AS bin",
            f"({start} + below * {span} / {bins}) / 2 AS lower_edge",
            f"({start} + (below + 1) * {span} / {bins}) / 2 AS upper_edge",
            "company_count",
        )
    )


def word_count_distribution(df: DataFrame, limit: int = 15) -> DataFrame:
    """Count raw and cleaned names by word count, for the ``limit`` smallest word counts observed."""
    return (
        _unpivot_name_forms(df)
        .where("value IS NOT NULL")
        .groupBy(F.regexp_count("value", F.lit(r"(?U)\S+")).alias("word_count"))
        .agg(
            F.expr("count_if(form = 'raw') AS raw_count"),
            F.expr("count_if(form = 'clean') AS clean_count"),
        )
        .orderBy("word_count")
        .limit(limit)
    )


def find_frequent_names(companies: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent raw and cleaned company names, ignoring null raw names."""
    rank = F.row_number().over(
        Window.partitionBy("form").orderBy(F.desc("company_count"), "name")
    )
    grouped_names = (
        _unpivot_name_forms(companies)
        .where("value IS NOT NULL")
        .groupBy("form", F.col("value").alias("name"))
    )
    name_counts = grouped_names.agg(F.expr("count(*) AS company_count"))
    # Spark applies the row_number() limit map-side first, so few rows reach the two window partitions.
    return name_counts.select(
        "form", rank.alias("place"), "name", "company_count"
    ).where(f"place <= {limit}")


def select_name_examples(companies: DataFrame) -> DataFrame:
    """Return the lowest-id companies for each ``topic``: a general preview, very short names, and names with digits."""
    topics = {"preview": ("true", 5), "short": (IS_SHORT, 10), "digit": (HAS_DIGIT, 20)}
    example_dfs = (
        top_n_rows(companies.where(condition), limit, "company_id").withColumn(
            "topic", F.lit(topic)
        )
        for topic, (condition, limit) in topics.items()
    )
    return reduce(DataFrame.union, example_dfs).select(
        "topic", "place", "company_id", "name"
    )


def legal_form_usage(
    companies: DataFrame, legal_forms: tuple[str, ...] = LEGAL_FORMS
) -> DataFrame:
    """Count how often each legal form occurs, appears before the last word, or is in a name of only legal forms."""
    forms_array = F.lit(list(legal_forms))
    usage_df = (
        companies.select(words(normalize("name")).alias("words"))
        .select("words", F.array_intersect("words", forms_array).alias("forms"))
        .selectExpr("*", "explode_outer(forms) AS legal_form")
        .selectExpr(
            "legal_form",
            "size(words) - size(array_remove(words, legal_form)) AS occurrences",
            "1 AS company_count",
            "int(array_position(words, legal_form) < size(words)) AS not_last",
            "int(size(array_except(words, forms)) = 0) AS emptied",
        )
    )
    zero_counts = companies.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(forms_array), *[F.lit(0)] * 4
    )
    totals = (
        usage_df.union(zero_counts)
        .groupBy("legal_form")
        .agg(*(F.sum(column).alias(column) for column in usage_df.columns[1:]))
    )
    return totals.where("legal_form IS NOT NULL")


def profile_with_sketches(df: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct name counts and cleaned-length quartiles per group. Only fixed-size sketches are shuffled.

    The counts have a standard error of 0.8%, and the quartiles have a rank error of at most 0.1%.
    """

    def approx_distinct_expr(column: str, condition: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({column} {condition}, xxhash64({column}), NULL), 14))"

    return (
        df.groupBy(group_col)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(approx_distinct_expr("name", "IS NOT NULL")).alias("distinct_raw"),
            F.expr(approx_distinct_expr("name_clean", "!= ''")).alias("distinct_clean"),
            F.expr(
                "percentile_approx(length(name_clean), array(0.25, 0.5, 0.75), 1000) AS quartiles"
            ),
        )
        .selectExpr(
            "*", "quartiles[0] AS q25", "quartiles[1] AS q50", "quartiles[2] AS q75"
        )
        .drop("quartiles")
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate which non-empty cleaned names make up at least ``min_share`` of all rows, in one pass and fixed memory.

    Every name that meets the threshold is returned, and none below half the threshold.
    """
    # A sketch's count error is at most 3.5 / max_tracked of its rows, and it only omits names below 1 / top_k of them.
    # The combined error is under a quarter of min_share, so the per-group estimates can simply be summed.
    top_k = math.ceil(8 / min_share)
    max_tracked = math.ceil(32 / min_share)
    agg_exprs = F.expr(
        f"approx_top_k(name_clean, {top_k}, {max_tracked}) AS top"
    ), F.expr("count(*) AS rows")
    return (
        df.groupBy(assign_merge_group())
        .agg(*agg_exprs)
        .selectExpr("top", "sum(rows) OVER () AS total_rows")
        .selectExpr("inline(top) AS (name_clean, estimated_rows)", "total_rows")
        .groupBy("name_clean")
        .agg(
            F.expr("sum(estimated_rows) AS estimated_rows"),
            F.expr("max(total_rows) AS total_rows"),
        )
        .where(
            f"name_clean != '' AND estimated_rows >= {0.75 * min_share} * total_rows"
        )
    )
