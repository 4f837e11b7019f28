"""Column expressions for word splitting and document keys."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["place", "variant"]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def join_words(word_array: Column, start: Column, length: Column | int) -> Column:
    """Join ``length`` words with single spaces, beginning at the zero-based index ``start``."""
    return F.concat_ws(" ", F.slice(word_array, start + 1, length))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Used directly in a lambda, it could be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def doc_key_columns() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``, the non-null composite key that identifies and sorts documents.

    Documents sort by id, nulls last. Different texts with the same id sort by hash.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return [
        sort_id.alias("place"),
        F.xxhash64("doc_id", text_or_empty()).alias("variant"),
    ]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bottom_k_prefilter(hash_col: Column, k: int, total: int) -> Column:
    """Check whether a 64-bit hash may be among the ``k`` smallest of ``total``, with a wide safety margin.

    Without this filter, every task would send its own ``k`` rows to the single task that selects the global bottom k.
    """
    return hash_col <= min(-(2**63) + 2**64 * 3 * k // max(total, 1), MAX_DOC_ID)
