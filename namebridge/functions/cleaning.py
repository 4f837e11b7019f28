"""Normalize raw names for matching, using built-in Spark expressions."""

import re
import unicodedata
from dataclasses import dataclass
from itertools import chain
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.functions.transliteration import to_ascii

if TYPE_CHECKING:
    from namebridge.operators.readings import Readings

# Words that indicate a company's legal form rather than its identity.
LEGAL_FORMS = tuple(
    "ab ag aps as bv corp cv eg ev fmba gmbh inc ivs kg kgaa ks limited llc llp lp ltd maatschap nv ohg oy "
    "plc pte sa sarl sca scs sl spa srl sro stichting vof vzw".split()
)

# Replacements for letters that have no Unicode decomposition.
LETTER_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "þ": "th",
    "ł": "l",
    "ı": "i",
    "ς": "σ",
}
ACCENTED_LATIN_RANGES = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
COMBINING_MARK_RANGE = range(0x0300, 0x0370)
CASED_CODE_POINTS = range(0x20000)

# Match a word, including any leading initials separated by dots or slashes: "j.p.morgan", "a/s", "b.v.".
WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"
WORD_PATTERN = (
    rf"(?:(?:[a-z][./]){{2,}}+|[a-z][./][a-z]|{WORD_CHARACTER}){WORD_CHARACTER}*+"
)


def _build_folding_tables() -> tuple[str, str, dict[str, str]]:
    """Return the from/to arguments for SQL translate(), and the multi-character expansions it cannot apply."""
    base_map = str.maketrans(LETTER_REPLACEMENTS) | dict.fromkeys(COMBINING_MARK_RANGE)
    latin_map = {
        cp: unicodedata.normalize("NFKD", chr(cp)).translate(base_map)
        for cp in chain(*ACCENTED_LATIN_RANGES)
    }
    folding_map = latin_map | base_map
    replacements, deletions, expansions = {}, [], {}
    for char in map(chr, CASED_CODE_POINTS):
        lower = char.lower()
        folded = lower.translate(folding_map)
        if len(folded) > 1:
            expansions[lower], folded = folded, lower
        if not folded:
            deletions.append(char)
        elif folded != char:
            replacements[char] = folded
    return (
        "".join([*replacements, *deletions]),
        "".join(replacements.values()),
        expansions,
    )


FOLD_FROM, FOLD_TO, EXPANSIONS = _build_folding_tables()


def fold_case_and_accents(name: Column | str) -> Column:
    """Lowercase a name and strip accents from Latin letters. Other scripts are not transliterated."""
    # One translate() does both, and avoids lower(), which takes seconds to load case mappings on each new executor.
    folded = F.translate(name, FOLD_FROM, FOLD_TO)
    for char, expansion in EXPANSIONS.items():
        folded = F.replace(folded, F.lit(char), F.lit(expansion))
    return folded


def normalize(name: Column | str) -> Column:
    """Fold case and accents, collapse initials, and join the words with single spaces. Null becomes ''."""
    spaced_words = F.concat_ws(
        " ", F.regexp_extract_all(fold_case_and_accents(name), F.lit(WORD_PATTERN), 0)
    )
    return F.replace(F.replace(spaced_words, F.lit(".")), F.lit("/"))


def remove_legal_forms(
    normalized: Column | str, legal_forms: tuple[str, ...] = LEGAL_FORMS
) -> Column:
    """Remove legal-form words from any position in a normalized name."""
    return _remove_words(normalized, "|".join(map(re.escape, legal_forms)))


def remove_single_char_words(normalized: Column | str) -> Column:
    """Remove single-character words from a normalized name, unless that would leave it empty."""
    return F.coalesce(
        F.nullif(_remove_words(normalized, "[^ ]"), F.lit("")), normalized
    )


def _remove_words(normalized: Column | str, pattern: str) -> Column:
    return F.ltrim(
        F.regexp_replace(
            F.concat(F.lit(" "), normalized), f" (?:{pattern})(?![^ ])", ""
        )
    )


def words(normalized: Column | str) -> Column:
    """Split a normalized name into words. An empty name yields an empty array."""
    return F.array_remove(F.split(normalized, " "), "")


@dataclass(frozen=True)
class Cleaning:
    """Name cleaning configuration. It is stored with the index, so both sides of a match are cleaned consistently.

    Attributes:
        legal_forms: Words to remove.
        drop_single_characters: Also remove single-character words. This tends to lower recall.
        transliterate: Transliterate to ASCII first, so that names can match across scripts.
        readings: Lookup table of spellings, applied before all other steps. This requires a join, so it is applied by
            ``with_clean_name``; calling this object builds a column expression for the other steps only.
    """

    legal_forms: tuple[str, ...] = LEGAL_FORMS
    drop_single_characters: bool = False
    transliterate: bool = False
    readings: "Readings | None" = None

    def __call__(self, name: Column | str) -> Column:
        cleaned = normalize(to_ascii(name) if self.transliterate else name)
        if self.legal_forms:
            cleaned = remove_legal_forms(cleaned, self.legal_forms)
        return (
            remove_single_char_words(cleaned)
            if self.drop_single_characters
            else cleaned
        )


def with_clean_name(df: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Add a non-null ``name_clean`` column derived from ``name``."""
    if cleaning.readings:
        df = cleaning.readings.spell(
            df, fold_case_and_accents("name"), into="_name_read"
        )
    cleaned = cleaning("_name_read" if cleaning.readings else "name")
    return df.withColumn("name_clean", F.coalesce(cleaned, F.lit(""))).drop(
        "_name_read"
    )
