"""Jobs that run each corpus operator on a directory of Parquet tables, using production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``), ``embeddings``
(``vec_id``, ``embedding``) and ``benchmark`` (``text``). When an operator outputs text or token IDs, the job reports
their digest.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.llm.attribution import attribute_tokens, line_sections, passage_sections
from namebridge.llm.columns import in_fold, text_or_empty, words
from namebridge.llm.encoding import Encoder, tokenizer_path
from namebridge.llm.importance import ImportanceResampler
from namebridge.llm.infill import FillInMiddle
from namebridge.llm.language_model import RecurrentScorer
from namebridge.llm.mixing import Mixture
from namebridge.llm.neighbours import NeighbourIndex
from namebridge.llm.packing import pack_documents, build_sequences
from namebridge.llm.personal_data import PII_PATTERNS, PersonalDataTagger, format_spans
from namebridge.llm.planted_examples import generate_synthetic_examples
from namebridge.llm.quality import BASE_POLICY, CURRENT_POLICY, write_ledger
from namebridge.llm.rank_encoding import RankEncoder
from namebridge.llm.simhash import SimHash
from namebridge.llm.staging import stage
from namebridge.llm.substrings import SubstringDedup
from namebridge.llm.token_files import read_token_files, write_token_files
from namebridge.llm.toxicity import ToxicityClassifier
from namebridge.plans.joins import materialize_with_size
from namebridge.plans.parallel import repartition_small_scan
from namebridge.plans.staging import new_staging_path
from namebridge.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_SPECIAL_TOKENS = {"<|endoftext|>": 50256}
WORD_VOCABULARY = "word_bpe_49k.json"

SIMHASH_DEDUP = SimHash(shingle_words=4, max_distance=4)
SUBSTRING_DEDUP = SubstringDedup(min_words=20)
MIXTURE = Mixture(weights=(3, 1, 2), max_epochs=2)
MIX_SHARE = 1.5
TOXICITY_THRESHOLD = 0.7
PASSAGE_CHARS = 512


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(table_path(sf_dir, "documents")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, training on two thirds of the documents and holding out the rest."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(1, 3)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out)
    train_labels = materialize_with_size(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), stage
    )
    classifier = ToxicityClassifier.fit(
        train_labels.join_to(docs.where(~held_out).select("doc_id", "text"), "doc_id")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "best_saving"
    )


def token_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as flat token files and read back each document's offset, length and checksum."""
    output = output or new_staging_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        output,
        Encoder(tokenizer_path(BYTE_VOCABULARY)),
        end_id=0,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return each document chunk's position and checksum."""
    return packing_layout(read_documents(spark, sf_dir)).drop("row_id", "ids")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` as in ``packed_pieces``, keeping the token ``ids`` and the ``row_id`` that distinguishes duplicates."""
    encoder = Encoder(tokenizer_path(WORD_VOCABULARY))
    chunks = pack_documents(docs, encoder, end_id=2, max_length=4096)
    checksum = _crc32_as_uint32(F.col("ids"), encoder.dtype).alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def training_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate the chunks from ``packing_layout`` into sequences, padded with the EOS token ID."""
    return build_sequences(
        chunks, Encoder(tokenizer_path(WORD_VOCABULARY)), pad_id=2, max_length=4096
    )


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per line. A token that spans lines is assigned to the line it overlaps most."""
    encoder = Encoder(tokenizer_path(BYTE_VOCABULARY))
    return attribute_tokens(
        read_documents(spark, sf_dir),
        line_sections(F.col("text")),
        encoder,
        rule="largest",
    )


def passage_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each document as a whole and count tokens per 512-character passage.

    A token that spans two passages is assigned to the one it overlaps most, or to the earlier one on a tie.
    """
    encoder = RankEncoder(tokenizer_path(BYTE_RANKS), BYTE_SPECIAL_TOKENS)
    passages = passage_sections(F.col("text"), PASSAGE_CHARS)
    return attribute_tokens(
        read_documents(spark, sf_dir), passages, encoder, rule="largest"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, using vectors whose ID is divisible by 20 as queries."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return NeighbourIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture sized at 150% of the corpus."""
    return MIXTURE.plan(read_documents(spark, sf_dir), [MIX_SHARE]).drop("share")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a recurrent model and word frequencies, both fitted on six sevenths of the corpus."""
    return RecurrentScorer().score(
        read_documents(spark, sf_dir), held_out=in_fold(2, 7)
    )


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    ledger = write_ledger(read_documents(spark, sf_dir))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_flags = (~BASE_POLICY.keeps()).alias(
        "base_failed"
    ), CURRENT_POLICY.keeps().alias("kept")
    return ledger.select(*base_cols, *policy_flags, *ledger.drop(*base_cols).columns)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters = SIMHASH_DEDUP.groups(read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and report a digest of the remaining words."""
    deduplicated = SUBSTRING_DEDUP.remove(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents and report digests of the transformed and restored text."""
    return FillInMiddle().digests(read_documents(spark, sf_dir))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in every document, returning counts and a digest of the regex matches along with all detected spans."""
    docs = read_documents(spark, sf_dir)
    tagged = PersonalDataTagger.fit(generate_synthetic_examples(docs)).find(docs)
    counts = (
        F.expr(
            f"bigint(size(filter(matches, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PII_PATTERNS
    )
    return tagged.withColumn(
        "matches", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(F.col("matches")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts and rank the 5% that are sampled."""
    target = spark.read.parquet(table_path(sf_dir, "benchmark"))
    resampled = ImportanceResampler().resample(
        read_documents(spark, sf_dir), target, percent=5
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def _crc32_as_uint32(ids: Column, dtype: np.dtype) -> Column:
    @F.arrow_udf("bigint")
    def compute_checksums(packed_ids: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(value.as_buffer(), dtype).astype("<u4")
            for value in packed_ids
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return compute_checksums(ids)
