"""Brute-force reference implementations that define the expected results, favouring clarity over speed."""

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from os.path import commonprefix

import regex

from namebridge.functions.cleaning import LEGAL_FORMS, LETTER_REPLACEMENTS
from namebridge.functions.delimited import NULL_MARKERS

WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"


def fold_to_plain_letters(name: str | None) -> str:
    text = regex.sub(
        "[À-ɏḀ-ỿ]", lambda m: unicodedata.normalize("NFKD", m[0]), (name or "").lower()
    )
    return regex.sub("[\u0300-\u036f]", "", text).translate(
        str.maketrans(LETTER_REPLACEMENTS)
    )


def read(name: str | None, transliterations: dict[str, str]) -> str:
    longest_first_pattern = "|".join(
        map(regex.escape, sorted(transliterations, key=len, reverse=True))
    )
    return regex.sub(
        longest_first_pattern,
        lambda m: transliterations.get(m[0], ""),
        fold_to_plain_letters(name),
    )


def link_with_readings(
    companies: Iterable[tuple],
    source: Iterable[tuple],
    transliterations: dict[str, str],
) -> list[tuple]:
    """Return each record's key, cleaned transliterated name, linked company ID and highest similarity."""
    index = CompanyIndex(
        (company_id, read(name, transliterations)) for company_id, name in companies
    )
    names = {key: clean(read(name, transliterations)) for key, name, *_ in source}
    best_scores = {
        name: max((score for _, score in index.nearest(name, 1)), default=None)
        for name in names.values()
    }
    return [
        (key, name, index.link(name), best_scores[name]) for key, name in names.items()
    ]


def normalize(name: str | None) -> str:
    text = fold_to_plain_letters(name)
    text = regex.sub(
        rf"(?<![{WORD_CHARS}])(?:[a-z][./])+[a-z][./]?",
        lambda m: "".join(filter(str.isalpha, m[0])),
        text,
    )
    return " ".join(regex.findall(f"[{WORD_CHARS}]+", text))


@cache
def clean(name: str | None) -> str:
    return " ".join(word for word in normalize(name).split() if word not in LEGAL_FORMS)


def grams(name: str, min_n: int = 3, max_n: int = 5) -> Counter:
    counts = Counter()
    for padded in (f" {word} " for word in name.split()):
        ngrams = [
            padded[i : i + n]
            for n in range(min_n, max_n + 1)
            for i in range(len(padded) - n + 1)
        ]
        counts.update(ngrams or [padded])
    return counts


class CompanyIndex:
    """Index of companies with a unique, non-empty cleaned name, ranked against a query by any scoring function."""

    def __init__(self, rows: Iterable[tuple]):
        names = {company_id: clean(name) for company_id, name, *_ in rows}
        name_counts = Counter(names.values())
        self.valid = {
            company_id: name
            for company_id, name in names.items()
            if name and name_counts[name] == 1
        }
        doc_freq = Counter(gram for name in self.valid.values() for gram in grams(name))
        self.idf = {
            gram: math.log((1 + len(self.valid)) / (1 + n)) + 1
            for gram, n in doc_freq.items()
            if n >= 2
        }
        self.vector = cache(self._vector)
        self.nearest = cache(self._nearest)

    def _vector(self, name: str) -> dict[str, float]:
        weights = {
            gram: tf * self.idf[gram]
            for gram, tf in grams(name).items()
            if gram in self.idf
        }
        norm = math.hypot(*weights.values())
        return {gram: weight / norm for gram, weight in weights.items()}

    def cosine(self, a: str, b: str) -> float:
        u, v = self.vector(a), self.vector(b)
        return round(sum(u[gram] * v[gram] for gram in u.keys() & v.keys()), 9)

    def ranked(
        self, name: str, score_fn: Callable[[str, str], float]
    ) -> list[tuple[int, float]]:
        scored = [
            (company_id, score_fn(name, company_name))
            for company_id, company_name in self.valid.items()
            if name
        ]
        return sorted(scored, key=lambda pair: (-pair[1], pair[0]))

    def _nearest(
        self, name: str, k: int | None = 25, min_score: float = 0.0
    ) -> list[tuple[int, float]]:
        return [
            pair
            for pair in self.ranked(name, self.cosine)
            if pair[1] > 0 and pair[1] >= min_score
        ][:k]

    def within_two_edits(self, name: str, k: int = 25) -> list[tuple[int, int]]:
        ranked = self.ranked(
            name, lambda a, b: -edits(a, b) if abs(len(a) - len(b)) <= 2 else -3
        )
        return [(company_id, -score) for company_id, score in ranked if score >= -2][:k]

    def sharing_most_words(self, name: str, k: int = 25) -> list[tuple[int, float]]:
        return [pair for pair in self.ranked(name, jaccard) if pair[1] > 0.5][:k]

    def link(self, name: str) -> int:
        return next((company_id for company_id, _ in self.nearest(name, 1, 0.7)), -1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def common_subsequence(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


def lcs_ratio(a: str, b: str) -> float:
    return 2 * common_subsequence(a, b) / (len(a) + len(b)) if a or b else 1.0


def jaro_winkler(s: str, g: str) -> float:
    match_window = max(0, max(len(s), len(g)) // 2 - 1)
    matched_indices = set()
    matched_chars = []
    for i, char in enumerate(s):
        candidates = [
            j
            for j, other in enumerate(g)
            if other == char and abs(i - j) <= match_window and j not in matched_indices
        ]
        if candidates:
            matched_indices.add(candidates[0])
            matched_chars.append(char)
    if not matched_chars:
        return float(s == g)
    m = len(matched_chars)
    t = (
        sum(char != g[j] for char, j in zip(matched_chars, sorted(matched_indices)))
        // 2
    )
    jaro = (m / len(s) + m / len(g) + (m - t) / m) / 3
    return (
        jaro + 0.1 * len(commonprefix([s[:4], g[:4]])) * (1 - jaro)
        if jaro > 0.7
        else jaro
    )


def token_set_ratio(s: str, g: str) -> float:
    a, b = set(s.split()), set(g.split())
    common, left, right = (
        " ".join(sorted(a & b) + sorted(diff)) for diff in (set(), a - b, b - a)
    )
    return (
        max(lcs_ratio(left, right), lcs_ratio(common, left), lcs_ratio(common, right))
        if a and b
        else 0.0
    )


def partial_ratio(s: str, g: str) -> float:
    scores = (
        lcs_ratio(short, long[max(start, 0) : start + len(short)])
        for short, long in ((s, g), (g, s))
        if len(short) <= len(long)
        for start in range(1 - len(short), len(long))
    )
    return max(scores) if s and g and s != g else float(s == g)


def jaccard(s: str, g: str) -> float:
    a, b = set(s.split()), set(g.split())
    return len(a & b) / max(len(a | b), 1)


@cache
def name_features(s: str, g: str) -> tuple[float, ...]:
    min_len, max_len = sorted((len(s), len(g)))
    token_sorted = (" ".join(sorted(name.split())) for name in (s, g))
    similarities = (
        jaro_winkler(s, g),
        token_set_ratio(s, g),
        lcs_ratio(*token_sorted),
        partial_ratio(s, g),
    )
    return (
        *similarities,
        jaccard(s, g),
        min_len / max(max_len, 1),
        float(max_len - min_len),
    )


def roc_auc(labeled_scores: Iterable[tuple[float, int]]) -> float | None:
    counts = Counter((round(score, 9), label) for score, label in labeled_scores)
    positives, negatives = (
        [(score, n) for (score, label), n in counts.items() if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        m * n * ((p > q) + (p == q) / 2) for p, m in positives for q, n in negatives
    )
    return (
        u_statistic / (sum(n for _, n in positives) * sum(n for _, n in negatives))
        if positives and negatives
        else None
    )


def cost(best_matches: Iterable[tuple], threshold: float) -> tuple[int, int, int, int]:
    """Return the cost and the FP, FN and TP counts for (score, candidate, label) rows at the given threshold."""
    outcomes = Counter()
    for score, candidate, label in best_matches:
        if score is not None and score >= threshold:
            outcomes["tp" if candidate == label else "fp"] += 1
        else:
            outcomes["tn" if label == -1 else "fn"] += 1
    return (
        5 * outcomes["fp"] + outcomes["fn"],
        outcomes["fp"],
        outcomes["fn"],
        outcomes["tp"],
    )


def find_min_cost_threshold(best_matches: list[tuple]) -> float:
    return min(
        (step / 499 for step in range(500)),
        key=lambda threshold: cost(best_matches, threshold)[0],
    )


def split_file(text: str | None) -> list[list[str]]:
    """Split a pipe-delimited file into records and fields with a character-level state machine."""
    records, fields, state = [], [""], "line start"
    for char in (text or "").removeprefix("\ufeff"):
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == '"' and state.endswith("start"):
            state = "quoted"
        elif char == "|":
            fields, state = [*fields, ""], "field start"
        elif char in "\r\n":
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return records + [fields] * (state != "line start")


def check_header(text: str | None) -> tuple:
    header, *records = split_file(text) or [[]]
    has_key = "test_index" in header
    has_name = "name" in header
    status = (
        "empty" if not header else "accepted" if has_key and has_name else "rejected"
    )
    return status, has_key, has_name, len(header), len(records)


def parse_file(text: str | None) -> list[tuple]:
    if check_header(text)[0] != "accepted":
        return []
    header, *records = split_file(text)
    parsed = []
    for record_number, fields in enumerate(records, start=1):
        key, name = (
            (fields + [""] * len(header))[header.index(column)]
            for column in ("test_index", "name")
        )
        key = (
            int(key)
            if regex.fullmatch(" *[+-]?[0-9]+ *", key) and -(2**63) <= int(key) < 2**63
            else None
        )
        if len(fields) > len(header):
            parsed.append((record_number, None, None, "too_many_fields"))
        else:
            parsed.append(
                (
                    record_number,
                    key,
                    None if name in NULL_MARKERS else name,
                    "bad_key" if key is None else "ok",
                )
            )
    return parsed


def load_file(text: str) -> tuple:
    """Return a file's load status, failing record number, loaded record count and total name length."""
    records = split_file(text)
    parsed = parse_file(text)
    # Appending a line adds a record unless the file ends inside an unclosed quote.
    errors = [("unclosed_quote", len(records) - 1)] * (
        len(split_file(text + "\nx")) == len(records)
    )
    errors += {
        "empty": [("empty", None)],
        "rejected": [("missing_column", 0)],
        "accepted": [],
    }[check_header(text)[0]]
    errors += [
        (status, record_number)
        for record_number, _, _, status in parsed
        if status != "ok"
    ]
    return (
        (*errors[0], 0, 0)
        if errors
        else ("loaded", None, len(parsed), sum(len(row[2] or "") for row in parsed))
    )
