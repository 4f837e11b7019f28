"""Transliterate any script to ASCII, so that Greek, Cyrillic or kana names can match their Latin spellings.

Spark has no such function. A lookup table is derived once from the Unicode character names, and built-in expressions
look up each character by its code point.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional transliterations of letters, syllables and symbols that cannot be derived from their Unicode names.
TRANSLITERATIONS = dict(pair.split(":") for pair in """
    ß:ss æ:ae œ:oe ø:o đ:d ð:d þ:th ł:l ı:i ə:e ŋ:ng
    α:a β:b γ:g δ:d ε:e ζ:z η:e θ:th ι:i κ:k λ:l μ:m ν:n ξ:x ο:o π:p ρ:r ς:s σ:s τ:t υ:u φ:f χ:ch ψ:ps ω:o
    а:a б:b в:v г:g д:d е:e ж:zh з:z и:i й:j к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:h ц:c ч:ch ш:sh
    щ:shch ъ: ы:y ь: э:e ю:yu я:ya є:ye і:i ґ:g ђ:dj ј:j љ:lj њ:nj ћ:c џ:dz
    €:eur £:gbp ¥:jpy ®:(r) ©:(c) °:deg
    """.split())
HEPBURN = {
    "si": "shi",
    "ti": "chi",
    "tu": "tsu",
    "hu": "fu",
    "zi": "ji",
    "di": "ji",
    "du": "zu",
}
CONSONANT_SCRIPTS = ("arabic", "armenian", "georgian", "hebrew", "thai")

# Code points in the lookup table: alphabets and symbols, compatibility forms, and mathematical and enclosed letters.
LOOKUP_RANGES = (
    range(0x0000, 0x3400),
    range(0xA640, 0xA800),
    range(0xFB00, 0x10000),
    range(0x1D400, 0x1D800),
    range(0x1F100, 0x1F190),
)

# A Hangul syllable's code point encodes its initial, vowel and final jamo, which come from these ranges.
HANGUL_SYLLABLE_RANGE = range(0xAC00, 0xD7A4)
INITIALS = range(0x1100, 0x1113)
VOWELS = range(0x1161, 0x1176)
FINALS = range(0x11A7, 0x11C3)

# Some kana modify adjacent ones. They are first mapped to control-character placeholders, which these rules resolve.
VOICED = "\x01"
PLOSIVE = "\x02"
SMALL = "\x03"
DOUBLING = "\x04"
KANA_RULES = (
    (f"[sc]hi{VOICED}", "ji"),
    (f"t?s(.){VOICED}", "z$1"),
    (f"k(.){VOICED}", "g$1"),
    (f"t(.){VOICED}", "d$1"),
    (f"[hf](.){VOICED}", "b$1"),
    (f"u{VOICED}", "vu"),
    (f"[hf](.){PLOSIVE}", "p$1"),
    (f"(sh|ch|j)i{SMALL}y", "$1"),
    (f"(?<![bdfgkmprstvyz])u{SMALL}", "w"),
    (f"[aiueo]{SMALL}", ""),
    (f"{DOUBLING}ch", "tch"),
    (f"{DOUBLING}([bdfghjkpstz])", "$1$1"),
    (f"[{VOICED}-{DOUBLING}]", ""),
)


def spell_character(char: str) -> str:
    """Transliterate one lowercase character. Symbols with no transliteration become a space, and accents are removed."""
    if char.isascii() or char in TRANSLITERATIONS:
        return TRANSLITERATIONS.get(char, char if char.isprintable() else " ")
    category = unicodedata.category(char)
    name = unicodedata.name(char, "").lower()
    if category == "Nd":
        return str(unicodedata.decimal(char))
    if kana := re.fullmatch(r"(?:hiragana|katakana) letter (small )?(\w+)", name):
        small_kana = {"tu": DOUBLING, "ka": "ka", "ke": "ke"}.get(
            kana[2], SMALL + kana[2]
        )
        return small_kana if kana[1] else HEPBURN.get(kana[2], kana[2])
    if name.endswith("voiced sound mark"):
        return PLOSIVE if "semi-voiced" in name else VOICED
    if syllable := re.search(r" (?:syllable|vowel sign) (?:\w+ )*(\w+)$", name):
        return syllable[1]
    if (decomposed := unicodedata.normalize("NFKD", char).lower()) != char:
        transliterated = "".join(map(spell_character, decomposed))
        return f" {transliterated} " if category.startswith("S") else transliterated
    if category in ("Mn", "Mc", "Me", "Cf", "Lm"):
        return ""
    if not category.startswith("L"):
        return " "
    if letter := re.search(
        r" (?:letter|character) (?:\S+ )*?([a-z]+)(?: with .*)?$", name
    ):
        return letter[1][0] if name.startswith(CONSONANT_SCRIPTS) else letter[1]
    # Unicode names give no reading for ideographs, so use the code point to keep different names distinct.
    return f" u{ord(char):x} "


def _build_jamo_map() -> dict[int, str]:
    """Derive jamo romanizations from Unicode syllable names; ``a`` is the first vowel, and ``g`` the first initial."""

    def romanize_syllable(*jamo: int) -> str:
        return spell_character(unicodedata.normalize("NFC", "".join(map(chr, jamo))))

    initials = {
        code_point: romanize_syllable(code_point, VOWELS[0])[:-1]
        for code_point in INITIALS
    }
    vowels = {
        code_point: romanize_syllable(INITIALS[0], code_point)[1:]
        for code_point in VOWELS
    }
    finals = {
        code_point: romanize_syllable(INITIALS[0], VOWELS[0], code_point)[2:]
        for code_point in FINALS[1:]
    }
    return initials | vowels | finals | {FINALS[0]: ""}


@cache
def _build_lookup_table() -> str:
    """Return the tab-separated transliterations of all code points in ``LOOKUP_RANGES``."""
    jamo_map = _build_jamo_map()
    code_points = (code_point for block in LOOKUP_RANGES for code_point in block)
    return "\t".join(
        jamo_map.get(code_point, "".join(map(spell_character, chr(code_point).lower())))
        for code_point in code_points
    )


def _transliterate_char(char: Column, table: Column) -> Column:
    code_point, offset = F.ascii(char), 0
    syllable_index = code_point - HANGUL_SYLLABLE_RANGE.start
    jamo_points = (
        INITIALS.start + F.floor(syllable_index / (len(VOWELS) * len(FINALS))),
        VOWELS.start + F.floor(syllable_index / len(FINALS)) % len(VOWELS),
        FINALS.start + syllable_index % len(FINALS),
    )
    transliterated = F.when(
        code_point.between(HANGUL_SYLLABLE_RANGE[0], HANGUL_SYLLABLE_RANGE[-1]),
        F.concat(*(table[jamo] for jamo in jamo_points)),
    )
    for block in LOOKUP_RANGES:
        transliterated = transliterated.when(
            code_point.between(block[0], block[-1]),
            table[code_point - (block.start - offset)],
        )
        offset += len(block)
    return transliterated.when(
        char.rlike(r"\p{L}"), F.format_string(" u%x ", code_point)
    ).otherwise(" ")


def to_ascii(name: Column | str) -> Column:
    """Transliterate a name column to ASCII, preserving nulls."""
    # Recompose the Cyrillic short i, the only letter whose transliteration depends on its accent.
    characters = F.regexp_extract_all(
        F.regexp_replace(name, "[иИ]\u0306", "й"), F.lit("(?s)."), 0
    )
    # Bind the lookup table to a lambda variable so that it appears only once in the query plan.
    table = F.array(F.split(F.lit(_build_lookup_table()), "\t"))
    parts = F.transform(
        table,
        lambda lookup: F.transform(
            characters, lambda char: _transliterate_char(char, lookup)
        ),
    )[0]
    transliterated = F.concat_ws("", parts)
    for pattern, replacement in KANA_RULES:
        transliterated = F.regexp_replace(transliterated, pattern, replacement)
    return F.coalesce(
        F.when(F.octet_length(name) > F.length(name), transliterated), name
    )
