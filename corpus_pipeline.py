"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All stages except the last preserve the input
columns. Any column may be null, duplicate rows are allowed, and empty input produces empty output. Texts are never
truncated, regardless of length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.llm.quality import (
    CURRENT_POLICY,
    ablations,
    filter_by_policy,
    filter_with_ledger,
)
from namebridge.llm.queries import (
    MIX_SHARE,
    MIXTURE,
    SIMHASH_DEDUP,
    SUBSTRING_DEDUP,
    WORD_VOCABULARY,
    packing_layout,
    read_documents,
    training_sequences,
)
from namebridge.llm.staging import stage
from namebridge.plans.staging import new_staging_path, scratch
from namebridge.sources.stages import Stages, fingerprint
from namebridge.sources.versions import Version


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, audit: Version | None = None
) -> DataFrame:
    """Keep the documents that pass the current quality policy. Null and empty texts are dropped.

    If ``audit`` is given, write two tables to it: ``ledger`` (why each document was kept or dropped) and ``ablations``.
    """
    if audit is None:
        return filter_by_policy(docs)
    filtered_docs, ledger = filter_with_ledger(docs)
    audit.write_table("ablations", ablations(audit.write_table("ledger", ledger).frame))
    return filtered_docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return SIMHASH_DEDUP.deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence, drop emptied documents, and recompute ``n_chars``."""
    deduped = SUBSTRING_DEDUP.deduplicate(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mixture. Null counts as a separate source."""
    return MIXTURE.take(docs, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the segments. A document sampled twice gets two ``row_id``s."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed segments with their token ids.

    Each stage is checkpointed under its name as a Parquet table in ``work_dir``, which defaults to a new directory in
    the shared staging area. A stage's intermediate tables are deleted when it ends. Rerunning with the same directory
    and documents resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    stage_store = _open_stage_store(spark, sf_dir, work_dir)
    for name, stage_fn in STAGES:
        docs = _run_stage(stage_store, name, stage_fn, docs, sf_dir).table(name).frame
    return docs


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline and write one row of padded token ids per sequence to the new Parquet table ``output``."""
    return stage(training_sequences(run(spark, sf_dir, work_dir)), output)


def quality_audit(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the quality ledger and ablations for the run in ``work_dir``, running the first stage if needed."""
    stage_store = _open_stage_store(spark, sf_dir, work_dir)
    docs = read_documents(spark, sf_dir)
    audit = _run_stage(stage_store, "quality_rules", drop_low_quality, docs, sf_dir)
    return audit.table("ledger").frame, audit.table("ablations").frame


def _open_stage_store(spark: SparkSession, sf_dir: str, work_dir: str | None) -> Stages:
    if work_dir is None:
        return Stages(spark, new_staging_path(spark, "pipeline"))
    settings = (
        CURRENT_POLICY,
        SIMHASH_DEDUP,
        SUBSTRING_DEDUP,
        MIXTURE,
        MIX_SHARE,
        WORD_VOCABULARY,
    )
    return Stages(spark, work_dir).given(
        fingerprint(read_documents(spark, sf_dir)), *settings
    )


def _run_stage(
    stage_store: Stages,
    name: str,
    stage_fn: Callable[..., DataFrame],
    docs: DataFrame,
    sf_dir: str,
) -> Version:
    def write_output(version: Version) -> None:
        stage_kwargs = {"audit": version} if stage_fn is drop_low_quality else {}
        version.write_table(
            name, stage_fn(stage_store.spark, docs, sf_dir, **stage_kwargs), stage
        )

    with scratch(stage_store.spark):
        return stage_store.run(name, write_output)
