import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders

import corpus_pipeline
from namebridge.llm.encoding import tokenizer_path
from namebridge.llm.quality import RULE_BITS
from namebridge.llm.queries import WORD_VOCABULARY
from namebridge.llm.staging import stage
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark):
    long_text = generate_text(900, seed=1)
    unique_text = generate_text(100, seed=2)
    short_text = generate_text(50, seed=3)
    overlapping_text = f"{unique_text}\n{long_text[: long_text.index(' ', 400)]}"
    rows = [
        (1, long_text, "a", 0),
        (1, long_text, "a", 0),
        (2, f"{long_text} more", "b", 0),
        (3, overlapping_text, None, None),
    ]
    low_quality_rows = [
        (doc_id, text, "a", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1], 10)
    ]
    docs = documents(
        spark, [*rows, (None, short_text, "b", 0), *low_quality_rows], SCHEMA
    )

    results = [docs]
    for _, step in corpus_pipeline.STAGES:
        results.append(stage(step(spark, results[-1], "")))
    _, filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert_rows_equal(filtered_df.select("doc_id"), zip([1, 1, 2, 3, None]))
    assert_rows_equal(deduped_df.select("doc_id"), zip([1, 3, None]))
    texts = {1: long_text, 3: f"{unique_text}\n", None: short_text}
    assert_rows_equal(
        trimmed_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in texts.items()],
    )
    # Of the 1575-word budget, the small sources are capped at 200 and 100. The remaining 1275 round to one 900-word copy.
    assert_rows_equal(mixed_df.select("doc_id"), zip([1, 3, 3, None, None]))
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for (doc_id,) in collect_rows(mixed_df.select("doc_id"))
    ]
    assert_rows_equal(packed_df.select("doc_id", "length", "ids_crc32"), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_and_output_decodes_to_input_texts(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    texts = [generate_text(300, seed) for seed in range(4)]
    rows = [
        (doc_id, text, "a", 0)
        for doc_id, text in enumerate([*texts, "too short to keep"])
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    corpus_pipeline.write_sequences(
        spark, str(tmp_path), f"{tmp_path}/sequences", f"{tmp_path}/work"
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_VOCABULARY))
    decoded = []
    tokenizer.decoder = decoders.ByteLevel()
    for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u2")[: sequence.length], sequence.offsets[1:]
        )
        decoded += [
            "".join(tokenizer.decode(ids[:-1]).replace("</w>", "").split())
            for ids in pieces
        ]
    assert len(decoded) == 6 and set(decoded) == {
        "".join(text.split()) for text in texts
    }

    audit_df, ablations_df = corpus_pipeline.quality_audit(
        spark, str(tmp_path), f"{tmp_path}/work"
    )
    assert_rows_equal(
        audit_df.select("doc_id", "failures"),
        [(0, 0), (1, 0), (2, 0), (3, 0), (4, RULE_BITS["too_few_words"])],
    )
    changed_df = ablations_df.where("changed_docs > 0").select(
        "version", "rule", "changed_words"
    )
    assert_rows_equal(
        changed_df, [("v1", "too_few_words", 4), ("v2", "too_few_words", 4)]
    )


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, step):
    rows = [
        (doc_id, text, ("a", None)[index % 2], None)
        for index, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    docs = documents(spark, rows, SCHEMA)
    longest_row = max(rows, key=lambda row: len(row[1] or ""))
    result = stage(step(spark, docs, ""))
    if name == "packing":
        assert result.where("start = 0").count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert longest_row[:2] in collect_rows(result.select("doc_id", "text"))
