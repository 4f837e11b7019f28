"""Test that fill-in-the-middle outputs match a whole-string reference and round-trip to the original text."""

import hashlib
import re

import pytest

from namebridge.llm import queries
from namebridge.llm.infill import FillInMiddle, restore_text
from tests.helpers import assert_rows_equal, read_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SENTINEL_LIKE_TEXTS = [
    "<P>",
    "a <S> b",
    "<M",
    "<<<P<S<M>"[:-1],
    "P> <S",
    ">S<",
    "a",
    "é",
    "@[`{",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(SENTINEL_LIKE_TEXTS * 5, -20),
    *((key, generate_text(60, key)) for key in range(100, 160)),
]


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def apply_fim_transform(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    split_hash_a, split_hash_b, sample_hash, mode_hash = (
        int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    mode, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if mode_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), mode, len(prefix), len(middle), f"{context}<M>{middle}"


def expected_hashed_rows(rows):
    return [
        (
            *apply_fim_transform(*row)[:-1],
            sha256(apply_fim_transform(*row)[-1]),
            sha256(row[1]),
        )
        for row in rows
    ]


@pytest.mark.parametrize("piece_units", [3, 16_384])
def test_outputs_and_digests_match_reference_for_any_chunk_size(spark, piece_units):
    infill = FillInMiddle(piece_units=piece_units)
    docs_df = documents(spark, ROWS)
    expected = [apply_fim_transform(*row) for row in ROWS]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows_equal(infill.transform(docs_df), expected)
    assert_rows_equal(infill.digests(docs_df), expected_hashed_rows(ROWS))


def test_outputs_round_trip_to_original_text(spark):
    output_df = FillInMiddle(seed=7, percent=100, suffix_first_percent=50).transform(
        documents(spark, ROWS)
    )
    assert_rows_equal(
        restore_text(output_df).select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in ROWS],
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    duplicates_df = spark.range(0, 400, 1, 4).selectExpr(
        "5L AS doc_id", "'the same text' AS text"
    )
    assert (
        FillInMiddle().transform(duplicates_df).rdd.glom().map(len).collect()
        == [100] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert FillInMiddle().digests(documents(spark, [])).count() == 0
    assert FillInMiddle().transform(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    assert_rows_equal(
        queries.fill_in_middle(spark, sample_dir),
        expected_hashed_rows([row[:2] for row in read_rows(sample_dir, "documents")]),
    )
