"""Test encoding, token files, sequence packing and token attribution against full-text tokenization."""

import random
from bisect import insort
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from namebridge.llm import batches
from namebridge.llm.attribution import (
    attribute_tokens,
    field_sections,
    line_sections,
    passage_sections,
)
from namebridge.llm.encoding import Encoder, tokenizer_path
from namebridge.llm.packing import pack_documents, build_sequences, shortest_pack_first
from namebridge.llm.queries import (
    BYTE_RANKS,
    BYTE_SPECIAL_TOKENS,
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
)
from namebridge.llm.rank_encoding import RankEncoder
from namebridge.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.helpers import assert_rows_equal, frame, random_texts, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import encode

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1aZéΣ語🙂 \u0085 　́\x1f",
    "  ",
    "'s",
    "the",
    " and",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(tokenizer_path(name))


@pytest.mark.parametrize("whole_texts", [False, True])
@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_word_cache_ids_and_spans_match_full_text_encoding(
    name, whole_texts, monkeypatch
):
    monkeypatch.setattr(batches, "REMEMBERED_BYTES", 50_000)
    fresh_encoder = Encoder(tokenizer_path(name), whole_texts=whole_texts)
    assert fresh_encoder._splits_words != whole_texts
    for texts in (
        random_texts(TEXT_FRAGMENTS, 1500, 25),
        EDGE_CASE_TEXTS,
        [None],
        random_texts(TEXT_FRAGMENTS, 1500, 25, seed=2),
    ):
        ids, bounds = fresh_encoder.ids(pa.array(texts, pa.string()), end_id=7)
        spans, token_bounds, starts = fresh_encoder.spans(pa.array(texts, pa.string()))
        for row, expected in enumerate(encode(name, text) for text in texts):
            assert ids[bounds[row] : bounds[row + 1]].tolist() == [*expected.ids, 7]
            assert (
                list(
                    map(
                        tuple,
                        spans[token_bounds[row] : token_bounds[row + 1]] - starts[row],
                    )
                )
                == expected.offsets
            )


def test_rank_encoder_spans_match_tokenizer_offsets():
    rank_encoder = RankEncoder(tokenizer_path(BYTE_RANKS), BYTE_SPECIAL_TOKENS)
    long_runs = ["it's<|endoftext|> so" + " " * 1_100_000 + "é b\n", "ab" * 50_000]
    for texts in (
        random_texts(TEXT_FRAGMENTS, 3000, 25),
        EDGE_CASE_TEXTS,
        [None],
        [],
        long_runs,
    ):
        spans, token_bounds, starts = rank_encoder.spans(pa.array(texts, pa.string()))
        assert np.diff(starts).tolist() == [len(text or "") for text in texts]
        for row, expected in enumerate(encode(BYTE_VOCABULARY, text) for text in texts):
            assert (
                list(
                    map(
                        tuple,
                        spans[token_bounds[row] : token_bounds[row + 1]] - starts[row],
                    )
                )
                == expected.offsets
            )


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "letter.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        RankEncoder(str(tmp_path / "letter.tiktoken"))


def test_large_vocabulary_with_cross_word_merges_uses_full_text_encoding_and_wide_ids(
    tmp_path,
):
    vocabulary = {"a": 0, " ": 1, " a": 2, " a ": 70_000}
    Tokenizer(models.BPE(vocabulary, [(" ", "a"), (" a", " ")])).save(
        str(tmp_path / "spaces.json")
    )
    ids, _ = Encoder(str(tmp_path / "spaces.json")).ids(pa.array(["a a "]), end_id=1)
    assert ids.tolist() == [0, 70_000, 1]


def test_applies_cross_word_merge_not_covered_by_probe_texts(tmp_path):
    merges = [("o", "f"), ("t", "h"), ("th", "e"), (" ", "the"), ("of", " the")]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"ofthea ", *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    texts = ["of the", "a the", "of a"]
    tokenizer.save(str(tmp_path / "phrases.json"))
    ids, _ = Encoder(str(tmp_path / "phrases.json")).ids(pa.array(texts), end_id=99)
    assert ids.tolist() == [
        token for text in texts for token in (*tokenizer.encode(text).ids, 99)
    ]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *((-doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    path = f"{tmp_path}/a 100% copy"
    manifest = write_token_files(
        documents(spark, rows), path, encoder(BYTE_VOCABULARY), end_id=0, shards=5
    ).collect()
    (tmp_path / "a 100% copy/shards/000000-lostattempt.tokens").write_bytes(b"half")

    loaded_rows = collect_rows(read_token_files(spark, path).orderBy("start"))
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, _, _, ids in loaded_rows
    ]
    assert_rows_equal(
        actual,
        [(doc_id, [*encode(BYTE_VOCABULARY, text).ids, 0]) for doc_id, text in rows],
    )
    assert [row[0] for row in loaded_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row[1] for row in loaded_rows] == list(
        accumulate((row[2] for row in loaded_rows[:-1]), initial=0)
    )

    assert len(manifest) == 5
    for entry in manifest:
        assert (
            TokenShard.open(path, entry.name, entry.dtype)[0].tolist()
            == actual[entry.first_document][1]
        )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 40:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    packs = [
        Counter(dict(pattern))
        for pattern in shortest_pack_first(histogram, 40).patterns.elements()
    ]
    assert sum(packs, Counter()) == Counter(histogram)
    assert sorted(sum(lengths.elements()) for lengths in packs) == sorted(pack_lengths)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 513)}
    assert len(shortest_pack_first(histogram, 512).patterns) <= 1024


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_packing_splits_match_greedy_reference(histogram, max_padding):
    pieces = sorted(Counter(histogram).elements())
    pack_lengths = []
    splits = defaultdict(Counter)
    max_packs = sum(pieces) // (40 * (1 - max_padding))
    while pieces:
        length = pieces.pop()
        free_space = 40 - min(pack_lengths, default=40)
        if free_space < length and (len(pack_lengths) < max_packs or not free_space):
            pack_lengths.append(length)
            continue
        pack_lengths[pack_lengths.index(40 - free_space)] += min(length, free_space)
        if free_space < length:
            splits[length][free_space] += 1
            insort(pieces, length - free_space)
    plan = shortest_pack_first(histogram, 40, max_padding)
    assert sorted(
        sum(Counter(dict(pattern)).elements()) for pattern in plan.patterns.elements()
    ) == sorted(pack_lengths)
    assert plan.cuts == splits and sum(
        40 - used for used in sorted(pack_lengths)[1:]
    ) <= max_padding * 40 * len(pack_lengths)


@pytest.mark.parametrize(
    "shortest, longest", [(1400, 1600), (2100, 2600), (3900, 4000), (1, 4096)]
)
def test_packing_plan_limits_padding_for_hard_to_pack_lengths(shortest, longest):
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**9) for length in range(shortest, longest + 1)
    }
    patterns, splits = shortest_pack_first(histogram, 4096, max_padding=0.01)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(
            length * repeats * count
            for pattern, count in patterns.items()
            for length, repeats in pattern
        )
        == total_tokens
    )
    assert total_tokens > 0.99 * 4096 * patterns.total() and len(patterns) <= 3 * 4096
    assert (
        sum(split_counts.total() for split_counts in splits.values())
        <= patterns.total()
    )


def mixed_lengths():
    duplicates = [(500 + number, "the same short text") for number in range(150)]
    return [
        *((doc_id, generate_text(doc_id % 90, doc_id)) for doc_id in range(300)),
        *duplicates,
        *make_edge_case_rows(),
    ]


def just_over_half_a_sequence():
    """Generate documents too long for any two to fit in 256 tokens. Each word is one token."""
    rng = random.Random(1)
    words = ["the", "and", "of", "to", "in"]
    return [
        (doc_id, " ".join(rng.choices(words, k=130 + doc_id % 7)))
        for doc_id in range(400)
    ]


def nearly_a_sequence():
    """Generate documents that nearly fill a sequence, so those used to fill the gaps are split many times."""
    rng = random.Random(2)
    words = ["the", "and", "of", "to", "in"]
    return [
        (doc_id, " ".join(rng.choices(words, k=225 + doc_id % 20)))
        for doc_id in range(300)
    ]


@pytest.mark.parametrize(
    "corpus", [mixed_lengths, just_over_half_a_sequence, nearly_a_sequence]
)
def test_packing_places_each_token_exactly_once_with_low_padding(
    spark, without_broadcasts, corpus
):
    rows = corpus()
    pieces_df = pack_documents(
        documents(spark, rows), encoder(WORD_VOCABULARY), end_id=2, max_length=256
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(
            pieces_df, encoder(WORD_VOCABULARY), 9, 256
        ).collect()
    }

    ids_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(
            ids_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens]
        )
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u2")[
            piece.offset : piece.offset + piece.length
        ]
        ids_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens] += ids.tolist()
        spans_by_sequence[piece.sequence_id].append(
            (piece.offset, piece.offset + piece.length)
        )
    expected = [
        (doc_id, [*encode(WORD_VOCABULARY, text).ids, 2]) for doc_id, text in rows
    ]
    assert_rows_equal(
        [(*key[1:], ids) for key, ids in ids_by_doc.items()],
        [(doc_id, len(ids), ids) for doc_id, ids in expected],
    )
    for sequence_id in range(len(sequences)):
        sequence = sequences[sequence_id]
        assert sorted(spans_by_sequence[sequence_id]) == list(
            pairwise([0, *sequence.offsets[1:], sequence.length])
        )
        padding = 0 if sequence.length.bit_count() == 1 else 256 - sequence.length
        assert (
            np.frombuffer(sequence.ids, "<u2")[sequence.length :].tolist()
            == [9] * padding
        )
    assert sum(sequence.length for sequence in sequences.values()) > 0.99 * 256 * len(
        sequences
    )


@pytest.mark.parametrize("tokens, stored", [(1, 1), (63, 256), (64, 64)])
def test_power_of_two_length_sequence_is_not_padded(spark, tokens, stored):
    piece_df = frame(
        spark,
        [(0, 0, tokens, b"ab" * tokens)],
        "sequence_id int, offset int, length int, ids binary",
    )
    assert (
        len(build_sequences(piece_df, encoder(WORD_VOCABULARY), 9, 256).first().ids)
        == 2 * stored
    )


@pytest.mark.parametrize("max_padding", [0, 0.2, 1])
def test_padding_limit_adds_at_most_one_split_per_full_sequence(spark, max_padding):
    rows = just_over_half_a_sequence()
    pieces_df = pack_documents(
        documents(spark, rows),
        encoder(WORD_VOCABULARY),
        2,
        max_length=256,
        max_padding=max_padding,
    )
    pack_lengths = [
        used
        for _, used in sorted(
            collect_rows(pieces_df.groupBy("sequence_id").sum("length"))
        )
    ]
    assert sum(256 - used for used in pack_lengths[:-1]) <= max_padding * 256 * len(
        pack_lengths
    )
    assert pieces_df.count() - len(rows) <= pack_lengths.count(256)
    assert (pieces_df.count() == len(rows)) == (max_padding == 1)


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_attributes_tokens_to_sections_by_rule(spark, rule):
    parts = random_texts(
        [*TEXT_FRAGMENTS, "inter", "nation", "al", "t", "h", "e"], 900, 3
    )
    rows = [(doc_id, *parts[3 * doc_id : 3 * doc_id + 3]) for doc_id in range(300)] + [
        (None, "t", None, "he")
    ]
    expected = []
    for doc_id, *fields in rows:
        section_by_char = [
            index for index, field in enumerate(fields) for _ in field or ""
        ]
        encoding = encode(BYTE_VOCABULARY, "".join(filter(None, fields)))
        token_sections = [section_by_char[start:end] for start, end in encoding.offsets]
        assigned = [
            {"first": t[0], "last": t[-1], "largest": max(t, key=t.count)}[rule]
            for t in token_sections
        ]
        crossing = [
            section for section, t in zip(assigned, token_sections) if t[0] != t[-1]
        ]
        expected += [
            (doc_id, name, assigned.count(n), crossing.count(n), len(assigned))
            for n, name in enumerate("abc")
        ]
    docs = frame(spark, rows, "doc_id bigint, a string, b string, c string")
    counts_df = attribute_tokens(
        docs, field_sections("abc", separator=""), encoder(BYTE_VOCABULARY), rule
    )
    assert_rows_equal(
        counts_df.select("doc_id", "name", "n_tokens", "n_crossing", "doc_tokens"),
        expected,
    )
    assert sum(row[3] for row in expected) > 20


def test_line_sections_sum_to_document_char_and_token_counts(spark):
    rows = [(1, "one\n\n two\nthree"), *make_edge_case_rows()]
    counts_df = attribute_tokens(
        documents(spark, rows), line_sections(F.col("text")), encoder(BYTE_VOCABULARY)
    )
    assert_rows_equal(
        counts_df.where("doc_id = 1").select("section", "start", "n_chars"),
        [(0, 0, 6), (1, 6, 4), (2, 10, 5)],
    )
    expected = defaultdict(lambda: np.zeros(3, int))
    for doc_id, text in rows:
        expected[doc_id] += 1, len(text or ""), len(encode(BYTE_VOCABULARY, text))
    totals_df = counts_df.groupBy("doc_id").agg(
        F.expr("count_if(section = 0)"), F.sum("n_chars"), F.sum("n_tokens")
    )
    assert_rows_equal(
        totals_df, [(doc_id, *sums.tolist()) for doc_id, sums in expected.items()]
    )


def test_passage_sections_sum_to_document_char_and_token_counts(spark):
    rows = [(1, "🙂🙂 international"), *make_edge_case_rows()]
    full_text_encoder = Encoder(tokenizer_path(BYTE_VOCABULARY), whole_texts=True)
    counts_df = attribute_tokens(
        documents(spark, rows), passage_sections(F.col("text"), 7), full_text_encoder
    )
    assert_rows_equal(
        counts_df.where("doc_id = 1").select("start", "n_chars", "n_crossing"),
        [(0, 7, 0), (7, 7, 1), (14, 2, 0)],
    )
    expected = defaultdict(lambda: np.zeros(2, int))
    for doc_id, text in rows:
        expected[doc_id] += len(text or ""), len(encode(BYTE_VOCABULARY, text))
    totals_df = counts_df.groupBy("doc_id").sum("n_chars", "n_tokens")
    assert_rows_equal(
        totals_df, [(doc_id, *sums.tolist()) for doc_id, sums in expected.items()]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = documents(spark, [])
    assert write_token_files(
        docs, str(tmp_path), encoder(BYTE_VOCABULARY), end_id=0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_documents(docs, encoder(WORD_VOCABULARY), end_id=2).isEmpty()
    assert attribute_tokens(
        docs, line_sections(F.col("text")), encoder(BYTE_VOCABULARY)
    ).isEmpty()
