"""Classify toxic text by comparing how well toxic and non-toxic zstandard dictionaries compress its windows.

There are two dictionary pairs, one per window size. The passage pair is trained on running text and detects toxic
phrases. A single insult saves too few bytes to be detected in a passage, so the word pair compares individual words.

Labels are per document, and most of a toxic document is non-toxic text, so each toxic dictionary is trained on the
windows that are overrepresented in toxic documents. The non-toxic word dictionary is trained on the most frequent
remaining windows and on hard negatives that would otherwise be false positives, such as harmless words containing a
slur.

A document's features count the windows whose byte savings reach each of several thresholds. A logistic regression turns
them into a probability. It is calibrated on all labelled documents using out-of-fold features, i.e. each document is
featurized with dictionaries that were trained without it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm.batches import split_batches
from namebridge.llm.columns import bottom_k_prefilter
from namebridge.llm.compression import (
    PASSAGE_STEP,
    WordDictionaryPair,
    PassageDictionaryPair,
    extract_passages,
    extract_windows,
)
from namebridge.llm.staging import broadcast, stage
from namebridge.plans.parallel import map_concurrently, get_max_parallelism

NUM_FOLDS = 4
MAX_WINDOWS = 8000
MAX_PASSAGES = 20_000
TEXT_BATCH_BYTES = 6 << 20

# A toxic window must exceed both this share of toxic documents and this log-likelihood ratio against the base rate.
MIN_TOXIC_SHARE = 0.75
MIN_EVIDENCE = 7.0
# A non-toxic window is a false positive if it saves at least this many bytes.
FALSE_POSITIVE_SAVING = 2

SAVING_THRESHOLDS = (1, 2, 3, 4, 5, 6)
PASSAGE_THRESHOLDS = (3, 5, 7, 10)
MAX_COUNT_BITS = 4
FEATURE_COLUMNS = [
    "size_bits",
    *map("saving_{}_bits".format, SAVING_THRESHOLDS),
    *map("passage_{}_bits".format, PASSAGE_THRESHOLDS),
]
SIZE_CLIP_QUANTILES = (0.02, 0.98)
L2_PENALTY = 0.1
NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    """Logistic regression intercept and weights that map ``FEATURE_COLUMNS`` to a probability.

    Longer texts have more random matches, so size lowers the score. It is clipped to ``usual_sizes``, the typical range
    in the labelled documents, because extrapolating would score very short texts as toxic and very long ones as not.
    """

    coefficients: tuple[float, ...]
    usual_sizes: tuple[int, int]

    @classmethod
    def fit(cls, histogram: pa.Table) -> "Calibration":
        """Fit a logistic regression to grouped document counts. Low feature cardinality bounds the number of groups."""
        histogram = histogram.sort_by(
            [(name, "ascending") for name in [*FEATURE_COLUMNS, "toxic"]]
        )
        sizes, *savings, labels, counts = (
            histogram[name].to_numpy() for name in [*FEATURE_COLUMNS, "toxic", "count"]
        )
        size_range = (
            np.quantile(
                sizes, SIZE_CLIP_QUANTILES, weights=counts, method="inverted_cdf"
            )
            if len(sizes)
            else (0, 0)
        )
        features = np.column_stack(
            [np.ones(len(sizes)), np.clip(sizes, *size_range), *savings]
        )
        weights = _fit_logistic_regression(features, labels, counts)
        # A negative weight on a passage feature is noise, so drop that feature and refit.
        while (passage_weights := weights[-len(PASSAGE_THRESHOLDS) :]).min() < 0:
            features[:, passage_weights.argmin() - len(passage_weights)] = 0
            weights = _fit_logistic_regression(features, labels, counts)
        return cls(tuple(weights.tolist()), tuple(map(int, size_range)))

    def probability(self) -> Column:
        (intercept, *weights), (min_size, max_size) = self.coefficients, map(
            F.lit, self.usual_sizes
        )
        size, *savings = map(F.col, FEATURE_COLUMNS)
        features = F.least(F.greatest(size, min_size), max_size), *savings
        return 1 / (
            1
            + F.exp(
                -intercept
                - sum(weight * value for weight, value in zip(weights, features))
            )
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained toxicity classifier. It is small and picklable."""

    dictionaries: tuple[WordDictionaryPair, PassageDictionaryPair]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_windows: int = MAX_WINDOWS,
        max_passages: int = MAX_PASSAGES,
    ) -> "ToxicityClassifier":
        """Train on the columns ``text`` and ``toxic`` (0 or 1).

        Counts and calibration use all rows. Each dictionary is trained on lists of at most ``max_windows`` words, or on
        at most ``max_passages`` hash-sampled passages. Unlabelled rows are dropped. Texts are deduplicated, and a text
        is toxic if any of its duplicates is. With no labelled rows, every score is 0.5; with only one class, all scores
        are biased towards that class.
        """
        spark = labelled_df.sparkSession
        deduped_df = (
            labelled_df.where("toxic IS NOT NULL")
            .groupBy("text")
            .agg(F.expr("int(max(int(toxic)) > 0) AS toxic"))
        )
        examples = stage(
            deduped_df.withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)))
        )
        *fold_dicts, final_dicts = zip(
            _train_word_dictionaries(examples, max_windows),
            _train_passage_dictionaries(examples, max_passages),
        )
        features_df = _with_features(
            examples.select("toxic", "fold", "text"), broadcast(spark, fold_dicts)
        )
        return cls(
            final_dicts,
            Calibration.fit(
                features_df.groupBy("toxic", *FEATURE_COLUMNS).count().toArrow()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score``, and ``best_saving``, the most bytes any window saves.

        The output has one row per input row, even for null or duplicate ids. A null text is scored as an empty string,
        and long texts are not truncated. Only ``doc_id`` and ``text`` are read.
        """
        input_df = docs.select("doc_id", F.lit(0).alias("fold"), "text")
        features_df = _with_features(
            input_df, broadcast(docs.sparkSession, [self.dictionaries])
        )
        return features_df.select(
            "doc_id", self.calibration.probability().alias("score"), "best_saving"
        )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (labels - predicted)) - L2_PENALTY * weights
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights


def _train_word_dictionaries(
    examples: DataFrame, max_windows: int
) -> list[WordDictionaryPair]:
    """Train one word dictionary pair per held-out fold, followed by a final pair on all folds."""
    spark = examples.sparkSession
    count_cols = [
        f"{label}_{fold}"
        for label in ("ordinary", "toxic")
        for fold in range(NUM_FOLDS)
    ]
    schema = ", ".join(["window binary", *(f"{name} bigint" for name in count_cols)])
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    counts_df = stage(
        examples.mapInArrow(partial(_count_windows, count_cols), schema)
        .groupBy("window")
        .agg(*sum_exprs)
    )
    totals = (
        counts_df.agg(
            F.sum(_document_count("toxic")), F.sum(_document_count("ordinary"))
        )
        .fillna(0)
        .first()
    )
    base_rate = (totals[0] + 1) / (sum(totals) + 2)

    def get_top_windows(df: DataFrame, score: Column) -> list[bytes]:
        ranked_df = (
            df.select("window", score.alias("merit"))
            .where("merit > 0")
            .orderBy(F.desc("merit"), "window")
        )
        return ranked_df.limit(max_windows).toArrow()["window"].to_pylist()

    folds = [*range(NUM_FOLDS), None]
    toxic_windows = map_concurrently(
        spark,
        lambda fold: get_top_windows(counts_df, _toxic_evidence(base_rate, fold)),
        folds,
    )
    common_windows = map_concurrently(
        spark, lambda fold: get_top_windows(counts_df, _non_toxic_score(fold)), folds
    )
    initial_pair = broadcast(
        spark,
        WordDictionaryPair(sorted(set().union(*toxic_windows)), common_windows[-1]),
    )
    non_toxic_df = counts_df.where(_document_count("ordinary") > 0).repartition(
        get_max_parallelism(spark)
    )
    false_positives_df = stage(
        non_toxic_df.mapInArrow(partial(_filter_false_positives, initial_pair), schema)
    )
    hard_negatives = map_concurrently(
        spark,
        lambda fold: get_top_windows(false_positives_df, _non_toxic_score(fold)),
        folds,
    )
    return [
        WordDictionaryPair(toxic, hard + common)
        for toxic, hard, common in zip(toxic_windows, hard_negatives, common_windows)
    ]


def _train_passage_dictionaries(
    examples: DataFrame, max_passages: int
) -> list[PassageDictionaryPair]:
    """Train one passage dictionary pair per held-out fold, followed by a final pair on all folds."""

    def sample_passages(label: int) -> list[dict]:
        texts_df = examples.where(F.col("toxic") == label)
        sample_key = F.xxhash64("passage")
        approx_count = (
            texts_df.agg(F.sum(F.octet_length("text"))).fillna(0).first()[0]
            // PASSAGE_STEP
        )
        passages_df = texts_df.mapInArrow(
            _explode_passages, "fold int, passage binary"
        ).where(bottom_k_prefilter(sample_key, max_passages, approx_count))
        return (
            passages_df.orderBy(sample_key, "fold")
            .limit(max_passages)
            .toArrow()
            .to_pylist()
        )

    samples = map_concurrently(examples.sparkSession, sample_passages, [1, 0])
    return [
        PassageDictionaryPair(
            *(
                [row["passage"] for row in rows if row["fold"] != held_out_fold]
                for rows in samples
            )
        )
        for held_out_fold in [*range(NUM_FOLDS), None]
    ]


def _explode_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        passages, row_indices = extract_passages(batch["text"])
        yield pa.record_batch(
            {
                "fold": batch["fold"].take(row_indices),
                "passage": pa.array(passages, pa.binary()),
            }
        )


def _document_count(label: str, held_out_fold: int | None = None) -> Column:
    return sum(
        F.col(f"{label}_{fold}") for fold in range(NUM_FOLDS) if fold != held_out_fold
    )


def _toxic_evidence(base_rate: float, held_out_fold: int | None) -> Column:
    toxic_count = _document_count("toxic", held_out_fold)
    non_toxic_count = _document_count("ordinary", held_out_fold)
    toxic_share = F.try_divide(toxic_count, toxic_count + non_toxic_count)
    llr = toxic_count * F.log(toxic_share / base_rate) + F.coalesce(
        non_toxic_count * F.log((1 - toxic_share) / (1 - base_rate)), F.lit(0)
    )
    return F.when(
        (toxic_share > max(MIN_TOXIC_SHARE, base_rate)) & (llr > MIN_EVIDENCE), llr
    )


def _non_toxic_score(held_out_fold: int | None) -> Column:
    return F.when(
        _document_count("ordinary", held_out_fold)
        >= _document_count("toxic", held_out_fold),
        _document_count("ordinary", held_out_fold),
    )


def _count_windows(
    cells: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each window, by label and fold. ``cells`` names the output count columns."""
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        windows, row_indices, window_indices = extract_windows(batch["text"])
        cell_indices = (
            batch["toxic"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
        )[row_indices]
        counts = np.bincount(
            cell_indices * len(windows) + window_indices,
            minlength=len(cells) * len(windows),
        )
        yield pa.record_batch(
            [windows, *counts.reshape(len(cells), len(windows))], ["window", *cells]
        )


def _filter_false_positives(
    pair: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pair.value.savings(batch["window"]) >= FALSE_POSITIVE_SAVING)


def _with_features(df: DataFrame, pairs: Broadcast) -> DataFrame:
    """Replace ``text`` with feature columns, computed using the dictionaries for each row's ``fold``."""
    schema = ", ".join(
        [
            df.drop("text").schema.toDDL(),
            *(f"{name} int" for name in [*FEATURE_COLUMNS, "best_saving"]),
        ]
    )
    return df.mapInArrow(partial(_extract_features, pairs), schema)


def _extract_features(
    pairs: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for fold, (word_pair, passage_pair) in enumerate(pairs.value):
            for batch in split_batches(
                [input_batch.filter(pc.equal(input_batch["fold"], fold))],
                TEXT_BATCH_BYTES,
            ):
                windows, window_rows, window_indices = extract_windows(batch["text"])
                word_savings = word_pair.savings(windows)[window_indices].astype(
                    np.int32
                )
                counts = [
                    np.bincount(
                        window_rows[word_savings >= threshold], minlength=len(batch)
                    )
                    for threshold in SAVING_THRESHOLDS
                ]
                passages, passage_rows = extract_passages(batch["text"])
                passage_savings = passage_pair.savings(passages)
                counts += [
                    np.bincount(
                        passage_rows[passage_savings >= threshold], minlength=len(batch)
                    )
                    for threshold in PASSAGE_THRESHOLDS
                ]
                size_bits, *count_bits = np.frexp(
                    [np.bincount(window_rows, minlength=len(batch)), *counts]
                )[1]
                best_saving = np.zeros(len(batch), np.int32)
                np.maximum.at(best_saving, window_rows, word_savings)
                passthrough = batch.drop_columns("text")
                columns = [
                    *passthrough.columns,
                    size_bits,
                    *np.minimum(count_bits, MAX_COUNT_BITS),
                    best_saving,
                ]
                yield pa.record_batch(
                    columns,
                    [*passthrough.column_names, *FEATURE_COLUMNS, "best_saving"],
                )
