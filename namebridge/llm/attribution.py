"""Count the tokens in each field or section of a document, based on the encoding of the whole document.

Encoding sections separately yields different tokens at their boundaries, so the counts would not sum to the document
total. Instead, each text is encoded once and the character spans of its tokens are joined to those of its sections.
Both are in the same row, so the interval join is a binary search within the task and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm.batches import sizes_to_offsets, concat_ranges, split_batches
from namebridge.llm.encoding import Encoder
from namebridge.llm.rank_encoding import RankEncoder
from namebridge.llm.staging import broadcast

AttributionRule = Literal["first", "last", "largest"]

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, section bigint, name string, start bigint, n_chars bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def line_sections(text: Column) -> Column:
    """Split text into one section per line, including the whitespace that follows it."""
    return _matches(text, r"[^\n]*\n\s*|[^\n]+", "line")


def passage_sections(text: Column, length: int) -> Column:
    """Split text into passages of ``length`` code points; the last may be shorter. Most passages end mid-word."""
    return _matches(text, f"(?s).{{1,{length}}}", "passage")


def field_sections(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    fields = [
        F.concat_ws("", F.col(name).cast("string"), F.lit(suffix))
        for name, suffix in zip(columns, suffixes)
    ]
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), text.alias("text"))
            for name, text in zip(columns, fields)
        )
    )


def attribute_tokens(
    docs_df: DataFrame,
    sections: Column,
    encoder: Encoder | RankEncoder,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Return token counts per section of each input row. ``sections`` is an array of ``name`` and ``text`` structs.

    A token that crosses a boundary is assigned to the section of its ``first`` or ``last`` character, or to the one
    with the ``largest`` overlap, with ties going to the earlier section. ``n_tokens`` therefore sums to ``doc_tokens``,
    and ``n_crossing`` counts the tokens assigned by ``rule``. ``start`` and ``n_chars`` are in code points.

    Null text is treated as empty, and very long text is encoded whole. A row without sections gets one empty, unnamed
    section. Ids may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {', '.join(get_args(AttributionRule))}.")
    default_sections = F.array(
        F.struct(F.lit(None).cast("string").alias("name"), F.lit("").alias("text"))
    )
    sections_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sections.alias("sections")
    )
    input_df = sections_df.withColumn(
        "sections",
        F.when(F.size("sections") > 0, F.col("sections")).otherwise(default_sections),
    ).select(
        "doc_id",
        F.col("sections.name").alias("names"),
        F.transform(
            "sections.text", lambda text: F.coalesce(F.length(text), F.lit(0))
        ).alias("lengths"),
        F.concat_ws("", "sections.text").alias("text"),
    )
    return input_df.mapInArrow(
        partial(_count_section_tokens, broadcast(docs_df.sparkSession, encoder), rule),
        TOKEN_COUNTS_SCHEMA,
    )


def _matches(text: Column, pattern: str, name: str) -> Column:
    parts = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.transform(
        parts, lambda part: F.struct(F.lit(name).alias("name"), part.alias("text"))
    )


def _count_section_tokens(
    encoder: Broadcast, rule: AttributionRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans, token_offsets, char_offsets = encoder.value.spans(batch["text"])
        lengths = batch["lengths"].flatten().to_numpy().astype(np.int64)
        section_counts = pc.list_value_length(batch["lengths"]).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), section_counts)
        section_offsets = sizes_to_offsets(lengths)
        token_sections, crossing = _assign_token_sections(
            spans[:, 0], spans[:, 1], section_offsets, rule
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "section": concat_ranges(np.zeros_like(section_counts), section_counts),
                "name": batch["names"].flatten(),
                "start": section_offsets[:-1] - char_offsets[row_indices],
                "n_chars": lengths,
                "n_tokens": np.bincount(token_sections, minlength=len(row_indices)),
                "n_crossing": np.bincount(
                    token_sections[crossing], minlength=len(row_indices)
                ),
                "doc_tokens": np.diff(token_offsets)[row_indices],
            }
        )


def _assign_token_sections(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index, and the indices of the tokens that cross a section boundary."""
    token_sections = np.searchsorted(offsets, np.maximum(ends - 1, 0), side="right") - 1
    crossing = np.flatnonzero(starts < offsets[token_sections])
    starts, ends = starts[crossing], ends[crossing]
    first_sections = np.searchsorted(offsets, starts, side="right") - 1
    if rule == "first":
        token_sections[crossing] = first_sections
    elif rule == "largest":
        num_sections = token_sections[crossing] - first_sections + 1
        tokens = np.repeat(np.arange(len(crossing)), num_sections)
        sections = concat_ranges(first_sections, num_sections)
        overlaps = np.minimum(ends[tokens], offsets[sections + 1]) - np.maximum(
            starts[tokens], offsets[sections]
        )
        token_sections[crossing] = sections[
            np.lexsort((-overlaps, tokens))[sizes_to_offsets(num_sections)[:-1]]
        ]
    return token_sections, crossing
