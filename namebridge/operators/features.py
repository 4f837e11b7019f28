"""String similarity features for name pairs.

Each function takes rows with the cleaned names ``s_name_clean`` (record) and ``g_name_clean`` (company) and
adds columns without a shuffle. Token sets, sorting and ratios are native Spark expressions; only the
character-level comparisons run in Python, in a single Arrow stage.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.functions import alignment

# Classifier input columns, in order. The first comes from blocking; the rest are computed here.
FEATURES = (
    "tfidf_similarity",
    "jaro_winkler",
    "token_set_ratio",
    "token_sort_ratio",
    "partial_ratio",
    "jaccard",
    "len_ratio",
    "len_diff",
)
NAME_FEATURES = FEATURES[1:]
# These features run character alignment in Python and dominate the runtime.
EXPENSIVE_FEATURES = (
    "jaro_winkler",
    "token_set_ratio",
    "token_sort_ratio",
    "partial_ratio",
)

# Applied in order; each step may reference columns from earlier steps.
_INTERMEDIATE_EXPRS = (
    {"_s": "coalesce(s_name_clean, '')", "_g": "coalesce(g_name_clean, '')"},
    {
        "_s_length": "length(_s)",
        "_g_length": "length(_g)",
        "_s_words": "sort_array(array_remove(split(_s, ' '), ''))",
        "_g_words": "sort_array(array_remove(split(_g, ' '), ''))",
    },
    {
        "_shared_words": "array_intersect(_s_words, _g_words)",
        "_s_other_words": "array_except(_s_words, _g_words)",
        "_g_other_words": "array_except(_g_words, _s_words)",
    },
    {
        "_s_sorted": "array_join(_s_words, ' ')",
        "_g_sorted": "array_join(_g_words, ' ')",
        "_s_other": "array_join(_s_other_words, ' ')",
        "_g_other": "array_join(_g_other_words, ' ')",
        "_shared_length": "length(array_join(_shared_words, ' '))",
        "_shared_count": "size(_shared_words)",
        "_word_count": "size(_shared_words) + size(_s_other_words) + size(_g_other_words)",
    },
)

# token_set_ratio compares three strings: the shared tokens, and the shared tokens plus each side's remaining ones.
# All three have a common prefix, so only the remaining tokens need aligning; the rest is derived from lengths.
_SHARED_PREFIX_LENGTH = "(_shared_length + least(_shared_count, 1))"
_FEATURE_EXPRS = {
    "jaro_winkler": "if(_s = _g, 1D, _jaro_winkler)",
    "token_set_ratio": f"""
        CASE WHEN _s_sorted = '' OR _g_sorted = '' THEN 0D
             WHEN _s_other = '' OR _g_other = '' THEN 1D
             ELSE greatest(
                 2 * ({_SHARED_PREFIX_LENGTH} + _other_common) / (2 * {_SHARED_PREFIX_LENGTH} + length(_s_other) + length(_g_other)),
                 2 * _shared_length / (_shared_length + {_SHARED_PREFIX_LENGTH} + least(length(_s_other), length(_g_other))))
        END""",
    "token_sort_ratio": "coalesce(try_divide(2 * _sorted_common, length(_s_sorted) + length(_g_sorted)), 1D)",
    "partial_ratio": "if(_s = _g, 1D, greatest(_s_in_g, _g_in_s))",
    "jaccard": "coalesce(try_divide(_shared_count, _word_count), 0D)",
    "len_ratio": "coalesce(try_divide(least(_s_length, _g_length), greatest(_s_length, _g_length)), 0D)",
    "len_diff": "double(abs(_s_length - _g_length))",
}


def with_features(
    pairs: DataFrame, features: Iterable[str] = NAME_FEATURES
) -> DataFrame:
    """Add similarity feature columns, computing only those requested. Null names are treated as empty strings.

    - ``jaro_winkler``: Jaro-Winkler similarity, which scores nearby matching characters and a common prefix.
    - ``token_set_ratio``: similarity ratio of the token sets; 1 if one is a subset of the other.
    - ``token_sort_ratio``: similarity ratio of the names after sorting their tokens.
    - ``partial_ratio``: similarity ratio of the shorter name and the best-matching substring of the longer one.
    - ``jaccard``: Jaccard similarity of the token sets.
    - ``len_ratio`` and ``len_diff``: the shorter length divided by the longer, and their absolute difference.

    The similarity ratio is twice the longest common subsequence (LCS) length divided by the combined length.
    """
    prepared_df = pairs
    for step in _INTERMEDIATE_EXPRS:
        prepared_df = prepared_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in step.items())
        )
    compared_df = prepared_df.withColumns(_build_comparison_columns())
    input_columns = (f"`{column}`" for column in pairs.columns)
    return compared_df.selectExpr(
        *input_columns, *(f"{_FEATURE_EXPRS[name]} AS {name}" for name in features)
    )


def _build_comparison_columns() -> dict[str, Column]:
    lcs_length_udf = F.arrow_udf(alignment.common_subsequence_length, "double")
    window_ratio_udf = F.arrow_udf(alignment.best_window_ratio, "double")
    return {
        "_jaro_winkler": F.arrow_udf(alignment.jaro_winkler_similarity, "double")(
            "_s", "_g"
        ),
        "_other_common": lcs_length_udf("_s_other", "_g_other"),
        "_sorted_common": lcs_length_udf("_s_sorted", "_g_sorted"),
        "_s_in_g": window_ratio_udf(F.expr("if(_s_length <= _g_length, _s, '')"), "_g"),
        "_g_in_s": window_ratio_udf(F.expr("if(_g_length <= _s_length, _g, '')"), "_s"),
    }
