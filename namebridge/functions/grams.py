"""Character n-grams of cleaned names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def character_ngrams(column: str, min_length: int, max_length: int) -> Column:
    """Return all n-grams of ``min_length`` to ``max_length`` characters from each word of a cleaned name.

    Words are padded with a space on either side, and n-grams never cross word boundaries. A padded word
    shorter than ``min_length`` is emitted as a single n-gram. Duplicates are kept.
    """
    return F.flatten(character_ngrams_by_word(column, min_length, max_length))


def character_ngrams_by_word(column: str, min_length: int, max_length: int) -> Column:
    """Like ``character_ngrams``, but return one array per word."""
    padded_words = f"transform(array_remove(split(`{column}`, ' '), ''), word -> concat(' ', word, ' '))"
    sizes = f"sequence(least({min_length}, length(padded)), least({max_length}, length(padded)))"
    ngrams = "transform(sequence(1, length(padded) - size + 1), start -> substr(padded, start, size))"
    return F.expr(
        f"transform({padded_words}, padded -> flatten(transform({sizes}, size -> {ngrams})))"
    )
