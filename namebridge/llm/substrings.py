"""Exact substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend.

1. Winnowing (Schleimer et al., 2003) selects the word n-gram with the lowest hash in each window as its anchor. The
   choice depends only on the window, so identical windows have the same anchor at the same offset. The windows that
   select the same occurrence of an anchor form its context (``reach`` in column names).
2. Occurrences of an anchor that appears more than once are the seeds. Each is joined only to the earliest occurrence,
   so a passage in a million documents produces a million pairs.
3. Each pair is extended in both directions: over the full context at once if the context hashes match, and word by
   word otherwise. Contiguous matches are merged into maximal repeats.
4. A window that differs from the earliest seed may still match a later one. These few windows, at the boundaries of
   repeats, are compared with each other by digest, which makes the result exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from namebridge.llm.batches import Words, concat_ranges, split_batches
from namebridge.llm.columns import (
    WHITESPACE_PATTERN,
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_key_columns,
    bind_once,
    join_words,
    words,
)
from namebridge.llm.staging import stage
from namebridge.plans.joins import find_hot_keys_from_counts, salted_join
from namebridge.plans.staging import new_staging_path, scratch

# Fibonacci hashing constant: the odd 64-bit integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

ANCHOR_SCHEMA = (
    "place bigint, variant bigint, has_id boolean, position int, "
    "anchor bigint, n_before int, n_from int, reach_hash bigint"
)
LOCATION_EXPR = "struct(place, variant, position, has_id) AS at"


@dataclass(frozen=True)
class SubstringDedup:
    """Finds every run of ``min_words`` words that also starts earlier in the same text or under a smaller ID.

    Words are compared without normalization, and always against the original input. Null text has no words, and null
    IDs sort last. Rows with the same ID and text count as one document and get the same result; different texts that
    share an ID are ordered by hash. ``anchor_words`` affects performance only, not the result.
    """

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words.")

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return each duplicate word span [``start``, ``end``) with its ``doc_id``, ``source_id`` and ``source_start``."""
        return self._repeats(docs).selectExpr(
            "doc_id", "start", "end", "source_id", "start - shift AS source_start"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return every row with duplicate spans removed from ``text``, preserving whitespace in the remaining text.

        Adds or replaces the columns ``n_removed`` (word count) and ``removed`` (spans of word positions).
        """
        row = (
            F.col("row")
            .withField("n_removed", F.col("n_removed"))
            .withField("removed", F.col("removed"))
        )
        return self._cut(docs).select(F.inline(F.array(row)))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Like ``remove``, but add no columns and drop rows whose words were all removed."""
        return (
            self._cut(docs)
            .where((F.col("n_removed") == 0) | F.col("row.text").rlike(WORD_PATTERN))
            .select("row.*")
        )

    def _cut(self, docs: DataFrame) -> DataFrame:
        spans = _merge_spans(self._repeats(docs), DOC_KEY_COLUMNS)
        spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
        )
        joined = docs.select(F.struct("*").alias("row"), *doc_key_columns()).join(
            stage(spans_by_doc), DOC_KEY_COLUMNS, "left"
        )
        text = F.col("row.text")
        removed = F.coalesce("cuts", F.array())
        cleaned_text = F.when(F.isnull("cuts"), text).otherwise(
            _remove_spans(text, F.col("cuts"))
        )
        n_removed = F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        fields = (
            F.col("row").withField("text", cleaned_text).alias("row"),
            n_removed.alias("n_removed"),
            removed.alias("removed"),
        )
        # Emit the cleaned text from a generator so it is computed once, however often it is referenced.
        return joined.select(F.inline(F.array(F.struct(*fields))))

    def _repeats(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            *doc_key_columns(), F.isnotnull("doc_id").alias("has_id"), "text"
        )
        with scratch(docs.sparkSession):
            matches = self._matches(texts).repartition(*DOC_KEY_COLUMNS)
            merged = _merge_spans(
                matches,
                [*DOC_KEY_COLUMNS, "doc_id", "source_id", "source_variant", "shift"],
            )
            return stage(merged, new_staging_path(docs.sparkSession, "repeats"))

    def _matches(self, texts: DataFrame) -> DataFrame:
        pairs = _pair_with_earliest(self._seeds(texts))
        full_matches = pairs.where("is_whole").selectExpr(
            "at", "source", "n_before AS left", "n_from AS right"
        )
        extended = stage(_extend_matches(pairs.where("NOT is_whole"), texts))
        partial_matches = extended.where(
            F.col("left") + F.col("right") >= self.min_words
        ).select(full_matches.columns)
        matches = full_matches.union(partial_matches).union(
            self._remaining_matches(extended)
        )
        return matches.selectExpr(
            "at.place",
            "at.variant",
            "if(at.has_id, at.place, NULL) AS doc_id",
            "if(source.has_id, source.place, NULL) AS source_id",
            "source.variant AS source_variant",
            "at.position - source.position AS shift",
            "at.position - left AS start",
            "at.position + right AS end",
        )

    def _seeds(self, texts: DataFrame) -> DataFrame:
        anchors = stage(
            texts.mapInArrow(
                partial(_winnow, self.min_words, self.anchor_words), ANCHOR_SCHEMA
            )
        )
        return stage(
            _skew_join_groups(
                anchors, anchors.groupBy("anchor").count().where("count > 1"), "anchor"
            )
        )

    def _remaining_matches(self, extended: DataFrame) -> DataFrame:
        """Match windows that extend beyond their seed's match. Any identical window also extends beyond its own match."""

        def extract_unmatched_windows(context_words: Column) -> Column:
            def exceeds_match(offset: Column) -> Column:
                return (offset < -F.col("left")) | (
                    offset + self.min_words > F.col("right")
                )

            def hash_window(offset: Column) -> Column:
                location = F.col("at").withField(
                    "position", F.col("at.position") + offset
                )
                digest = F.md5(
                    join_words(
                        context_words, F.col("n_before") + offset, self.min_words
                    )
                )
                return F.struct(location.alias("at"), digest.alias("digest"))

            offsets = F.sequence(-F.col("n_before"), F.col("n_from") - self.min_words)
            return F.transform(F.filter(offsets, exceeds_match), hash_window)

        windows = stage(
            extended.select(
                F.inline(bind_once(words(F.col("reach")), extract_unmatched_windows))
            )
        )
        digest_counts = windows.groupBy("digest").agg(
            F.min("at").alias("source"), F.count("*").alias("count")
        )
        pairs = _skew_join_groups(
            windows, digest_counts.where("count > 1"), "digest"
        ).where("source < at")
        return pairs.selectExpr(
            "at", "source", "0 AS left", f"{self.min_words} AS right"
        )


def _winnow(
    min_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's ``position`` and its context size in words: ``n_before`` that position and ``n_from`` it onward."""
    for batch in split_batches(batches):
        batch_words = Words.of(batch["text"])
        n_windows = np.maximum(batch_words.counts - min_words + 1, 0)
        if not n_windows.any():
            continue
        window_starts = concat_ranges(batch_words.bounds[:-1], n_windows)
        word_hashes = _word_hashes(batch_words.values)
        anchor_hashes = _ngram_hashes(word_hashes, anchor_words)
        window_hashes = _ngram_hashes(word_hashes, min_words)
        window_anchors = _sliding_argmin(anchor_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        first = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last = np.append(first[1:], len(window_anchors)) - 1
        anchors = window_anchors[first]
        row_indices = np.repeat(np.arange(len(batch)), n_windows)[first]
        # A context's first and last windows overlap, so their hashes and the distance between them identify it.
        first = window_starts[first]
        last = window_starts[last]
        context_hashes = (
            (window_hashes[first] * HASH_MULTIPLIER ^ window_hashes[last]).view(
                np.int64
            )
            + last
            - first
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices)
                    for name in (*DOC_KEY_COLUMNS, "has_id")
                },
                "position": (anchors - batch_words.bounds[row_indices]).astype(
                    np.int32
                ),
                "anchor": anchor_hashes[anchors].view(np.int64),
                "n_before": (anchors - first).astype(np.int32),
                "n_from": (last + min_words - anchors).astype(np.int32),
                "reach_hash": context_hashes,
            }
        )


def _word_hashes(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the ``length``-word n-gram starting at each position."""
    hashes = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & LOW_32_BITS_MASK).view(np.int64)


def _skew_join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows to their group's aggregates. Hot keys (large ``count``) are salted to spread them across all tasks."""
    groups = stage(groups)
    return salted_join(
        df, groups.drop("count"), key, hot=find_hot_keys_from_counts(groups, key)
    )


def _pair_with_earliest(seeds: DataFrame) -> DataFrame:
    """Pair each later seed (``at``) with its anchor's earliest occurrence (``source``) and stage the result.

    ``is_whole`` is true when their context hashes match.
    """
    seeds = seeds.selectExpr(
        "anchor", LOCATION_EXPR, "n_before", "n_from", "reach_hash"
    )
    earliest = F.expr("min(struct(at.*, n_before, n_from, reach_hash)) AS first")
    pairs = _skew_join_groups(
        seeds,
        seeds.groupBy("anchor").agg(earliest, F.count("*").alias("count")),
        "anchor",
    ).selectExpr(
        "at",
        "n_before",
        "n_from",
        "struct(first.place, first.variant, first.position, first.has_id) AS source",
        "first.n_before AS source_before",
        "first.n_from AS source_from",
        "reach_hash = first.reach_hash AS is_whole",
    )
    return stage(pairs.where("source < at"))


def _extend_matches(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Count the words each seed shares with its source to the ``left`` and ``right``, keeping its context as ``reach``.

    The anchor words are compared too, so anchor hash collisions cannot cause false matches.
    """
    seeds = pairs.selectExpr(
        "at", "n_before", "n_from", "source", "bigint(NULL) AS count"
    )
    sources = pairs.groupBy("source", "source_before", "source_from").count()
    contexts = _with_context_words(
        seeds.union(
            sources.select("source", "source_before", "source_from", "source", "count")
        ),
        texts,
    )
    keyed = contexts.withColumn(
        "key", F.concat_ws(" ", "source.place", "source.variant", "source.position")
    )
    source_contexts = keyed.where("count > 0").selectExpr(
        "key", "before AS their_before", "onward AS their_onward", "count"
    )
    return _skew_join_groups(
        keyed.where("count IS NULL"), source_contexts, "key"
    ).select(
        "at",
        "source",
        _common_prefix_length(
            F.reverse(words(F.col("before"))), F.reverse(words(F.col("their_before")))
        ).alias("left"),
        _common_prefix_length(
            F.split("onward", " "), F.split("their_onward", " ")
        ).alias("right"),
        "n_before",
        "n_from",
        F.concat_ws(" ", "before", "onward").alias("reach"),
    )


def _with_context_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each seed's context words ``before`` its position and from there ``onward``, and stage the result."""
    seeds_by_doc = seeds.groupBy("at.place", "at.variant").agg(
        F.collect_set(F.struct("*")).alias("seeds")
    )

    def add_context(all_words: Column, seed: Column) -> Column:
        position = seed["at"]["position"]
        n_before = seed["n_before"]
        with_before = seed.withField(
            "before", join_words(all_words, position - n_before, n_before)
        )
        return with_before.withField(
            "onward", join_words(all_words, position, seed["n_from"])
        )

    contexts = bind_once(
        words(F.col("text")),
        lambda all_words: F.transform(
            "seeds", lambda seed: add_context(all_words, seed)
        ),
    )
    return stage(
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(seeds_by_doc, DOC_KEY_COLUMNS)
        .select(F.inline(contexts))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key must belong to a single document."""
    span_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(span_window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint word spans from a text, including each removed word's trailing whitespace."""

    def join_remaining(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        remaining_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.concat_ws(
            "",
            F.regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
            F.flatten(remaining_slices),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        join_remaining,
    )
