"""Text quality rules backed by a ledger: metrics are computed once, and policies and ablations read the failure bitmask.

Uses only built-in Spark functions and never shuffles document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm.columns import (
    WORD_PATTERN,
    bind_once,
    join_words,
    text_or_empty,
    words,
)
from namebridge.llm.staging import stage

REPEAT_WINDOW = 8

# Failure condition per rule. A rule's bit index is its position here, so append new rules to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 50 * n_lines",
    "stutter": "100 * n_echo_words > 50 * n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(
                f"Policy {self.version} names unknown rules: {', '.join(sorted(unknown))}."
            )

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "duplicate_lines",
        "few_letters",
        "shouting",
        "bullet_lines",
        "cut_off_lines",
        "stutter",
    ),
)


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return the ledger: ``doc_id``, all metrics and the ``failures`` bitmask for each input row.

    Null or blank text scores 0 on every metric and fails only ``too_few_words``. Long texts are not truncated. IDs may
    be null or duplicated, and other columns are not read.
    """
    return stage(_evaluate_rules(docs, F.col("doc_id")), path)


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    return (
        _evaluate_rules(docs, F.struct("*").alias("row"))
        .where(policy.keeps())
        .select("row.*")
    )


def filter_with_ledger(
    docs: DataFrame, policy: Policy = CURRENT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Return the ``filter_by_policy`` result and the ledger for all rows, computing the metrics only once."""
    evaluated = stage(_evaluate_rules(docs, F.struct("*").alias("row")))
    return evaluated.where(policy.keeps()).select("row.*"), evaluated.select(
        "row.doc_id", *evaluated.drop("row").columns
    )


def ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Report the effect of toggling each ``rule`` in each policy ``version``.

    ``failing_docs`` counts documents that fail the rule. ``changed_docs`` counts those that fail no other rule in the
    policy, and ``changed_words`` counts their words. Toggling the rule would restore these documents if it is
    ``enforced`` and drop them otherwise. ``implied_failures`` is the bitmask of other rules that every failing document
    also fails, or null if no document fails. An empty ledger produces no rows.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_toggles = [
        F.struct(
            F.lit(policy.version).alias("version"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.lit(bit).cast("bigint").alias("bit"),
            F.lit(policy.mask & ~bit).cast("bigint").alias("others"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    fails_rule = "failures & bit != 0"
    fails_only_rule = "failures & (bit | others) = bit"
    return (
        failure_counts.select("*", F.inline(F.array(*rule_toggles)))
        .groupBy("version", "rule", "enforced")
        .agg(
            F.expr(f"sum(if({fails_rule}, docs, 0)) AS failing_docs"),
            F.expr(f"sum(if({fails_only_rule}, docs, 0)) AS changed_docs"),
            F.expr(f"sum(if({fails_only_rule}, words, 0)) AS changed_words"),
            F.expr(
                f"bit_and(failures & ~bit) FILTER (WHERE {fails_rule}) AS implied_failures"
            ),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so filtering on the rules cannot recompute the metrics.
    metrics = docs.select(
        passthrough_col,
        F.inline(F.transform(F.array(_split_text(text_or_empty())), _compute_metrics)),
    )
    bitmask_expr = " | ".join(
        f"if({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    return metrics.withColumn("failures", F.expr(bitmask_expr))


def _split_text(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )


def _compute_metrics(parts: Column) -> Column:
    text = parts["text"]
    all_words = parts["words"]
    lines = parts["lines"]
    metrics = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_echo_words": F.size(
            F.filter(all_words, lambda word, index: word == F.get(all_words, index - 1))
        ),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•·]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                lines, lambda line: F.right(line, F.lit(8)).rlike(r"(\.\.\.|…)\s*$")
            )
        ),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped when all windows are distinct."""
    starts = F.sequence(F.lit(0), F.size(all_words) - REPEAT_WINDOW)

    def count_words(windows: Column) -> Column:
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            bind_once(_repeated_window_starts(windows), _count_covered_words)
        )

    windows = F.transform(
        starts, lambda start: join_words(all_words, start, REPEAT_WINDOW)
    )
    return F.when(
        F.size(all_words) > REPEAT_WINDOW, bind_once(windows, count_words)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of duplicate windows, found by sorting and comparing adjacent entries."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_windows, index - 1)
            next_item = F.get(sorted_windows, index + 1)
            return item["window"].eqNullSafe(prev_item["window"]) | item[
                "window"
            ].eqNullSafe(next_item["window"])

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return bind_once(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
