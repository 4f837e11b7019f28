"""Made-up clean names, in the form in which tasks get them."""

import math
from collections import Counter

import pyarrow as pa

from namebridge.plans.pages import BatchSource
from tests.helpers import random_texts

SYLLABLES = [
    *(consonant + vowel for consonant in "dkmrz" for vowel in "aeoы"),
    " ",
    *["berg ", " holding "] * 3,
]


def generate_names(count: int, seed: int = 1) -> list[str]:
    return sorted(
        {
            " ".join(text.split())
            for text in random_texts(SYLLABLES, count, longest=9, seed=seed)
        }
    )


def grams_by_word(name: str) -> list[list[str]]:
    words = (f" {word} " for word in name.split())
    return [
        [
            word[at : at + size]
            for size in (3, 4, 5)
            for at in range(len(word) - size + 1)
        ]
        for word in words
    ]


def build_company_index(names: list[str]) -> tuple[pa.Table, BatchSource]:
    """Return companies with their grams, and their vocabulary."""
    grams = [[gram for word in grams_by_word(name) for gram in word] for name in names]
    counts = Counter(gram for own in grams for gram in dict.fromkeys(own))
    idf = {
        gram: math.log((1 + len(names)) / (1 + count)) + 1
        for gram, count in counts.items()
        if count > 1
    }
    vocabulary = pa.table({"gram": list(idf), "idf": list(idf.values())})
    companies = pa.table(
        {"company_id": range(len(names)), "name_clean": names, "grams": grams}
    )
    return companies, lambda: vocabulary.to_batches(1000)
