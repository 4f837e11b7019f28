"""Naive reference implementations of the corpus operators."""

from collections import Counter
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from namebridge.llm.encoding import tokenizer_path
from tests.llm.corpus import ascii_lower, split_words


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def remove_duplicate_spans(rows, span_length):
    seen, deduplicated = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - span_length + 1):
            span = tuple(words[start : start + span_length])
            if span in seen:
                removed.update(range(start, start + span_length))
            seen.add(span)
        deduplicated[row] = len(removed), " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
    return [(row[0], *deduplicated[row]) for row in rows]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False)
