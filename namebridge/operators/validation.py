"""Cross-validation and holdout evaluation on labelled records.

Records are split by a seeded hash of their id. The split is deterministic, independent of the labels, needs no
shuffle, and keeps all pairs of a record together.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namebridge.functions.tallies import TALLY_SCHEMA, tally
from namebridge.functions.trees import Forest, PairFeatureMatrix, TreeSettings
from namebridge.operators.boosting import PAIR_KEY, Examples, FitSpec, fit_boosted_trees
from namebridge.operators.bundles import to_feature_matrix, get_bundle_positions
from namebridge.operators.classifier import SEED, PairClassifier
from namebridge.operators.costs import (
    select_min_cost,
    compute_cost_at_threshold,
    compute_cost_curve,
)
from namebridge.operators.decisions import PROBABILITY_ORDER, select_best_candidate
from namebridge.operators.evaluation import roc_auc, roc_auc_from_histograms
from namebridge.operators.features import FEATURES
from namebridge.plans.staging import materialize

VALIDATION_FRACTION = 0.2
NUM_FOLDS = 3
SPLIT_HISTOGRAM_COLUMNS = ("side", "bucket", "tally")

# Builds a task's output from its held-out pairs, the index of a fit, and that fit's scores.
ReportFn = Callable[[pa.Table, int, np.ndarray], pa.Table]


def assign_fold(folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return the zero-based fold of each row, based on a hash of ``train_index``."""
    return F.expr(f"int(pmod(xxhash64(train_index, {seed}), {folds}))")


def is_validation_record(
    share: float = VALIDATION_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a row's ``train_index`` falls in the held-out fraction ``share`` of records."""
    num_buckets = 10_000
    return assign_fold(num_buckets, seed) < share * num_buckets


def bundle_examples(examples: Examples, folds: int, seed: int) -> Examples:
    """Also store the pairs in bundles, which pays off after a few batches of fits on the same folds."""
    return examples.bundled(FEATURES, assign_fold(folds, seed))


def cross_validate_scores(
    examples: Examples,
    fit_specs: Sequence[FitSpec],
    columns: Sequence[str],
    folds: int,
    seed: int,
) -> DataFrame:
    """Train several models together, then score each model's held-out fold in a single pass.

    The result contains the given ``columns`` of the pairs, the ``fit`` index, and that fit's ``match_prob``.
    """
    return _cross_validate(
        examples,
        fit_specs,
        columns,
        folds,
        seed,
        _append_scores,
        _get_scored_schema(examples, columns),
    )


def cross_validate_auc(
    examples: Examples, fit_specs: Sequence[FitSpec], folds: int, seed: int
) -> DataFrame:
    """Return each ``fit``'s exact ``roc_auc`` on its held-out fold, with ``positives`` and ``negatives``."""
    histograms_df = _cross_validate(
        examples,
        fit_specs,
        ["match"],
        folds,
        seed,
        _build_score_histogram,
        f"{TALLY_SCHEMA}, fit bigint",
    )
    return roc_auc_from_histograms(histograms_df, "fit")


def cross_validate_best_candidates(
    examples: Examples, fit_specs: Sequence[FitSpec], folds: int, seed: int
) -> DataFrame:
    """Return the most probable candidate of every held-out record, per ``fit``."""
    columns = [*PAIR_KEY, "tfidf_similarity"]
    top_pairs_df = _cross_validate(
        examples,
        fit_specs,
        columns,
        folds,
        seed,
        _keep_top_pairs,
        _get_scored_schema(examples, columns),
    )
    return select_best_candidate(
        top_pairs_df, ["fit", "train_index"], PROBABILITY_ORDER
    )


def _cross_validate(
    examples: Examples,
    fit_specs: Sequence[FitSpec],
    columns: Sequence[str],
    folds: int,
    seed: int,
    report: ReportFn,
    schema: str,
) -> DataFrame:
    fold_col = assign_fold(folds, seed)
    held_out_folds = [spec.left_out for spec in fit_specs]
    forests = [
        Forest(leaves, len(FEATURES))
        for leaves in fit_boosted_trees(examples, fit_specs, FEATURES, fold_col, seed)
    ]
    inputs = examples.inputs(FEATURES, fold_col, columns)
    result_df, _ = examples.pass_over(
        inputs,
        forests,
        held_out_folds,
        lambda broadcast: partial(_score_folds, broadcast, held_out_folds, report),
        schema,
    )
    return result_df


def _score_folds(
    forests: Broadcast,
    folds: list[int],
    report: ReportFn,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    fold_by_fit = {
        fit: fold for fit, fold in enumerate(folds) if forests.value[fit] is not None
    }
    for fold in dict.fromkeys(fold_by_fit.values()) if batches else ():
        if fold_table := pa.Table.from_batches(batches).filter(
            pc.field("fold") == fold
        ):
            feature_matrix = PairFeatureMatrix(
                to_feature_matrix(fold_table["features"]),
                get_bundle_positions(fold_table),
            )
            pair_columns = fold_table.select(
                range(1, fold_table.column_names.index("fold"))
            )
            for fit in (
                fit
                for fit, held_out_fold in fold_by_fit.items()
                if held_out_fold == fold
            ):
                yield from report(
                    pair_columns,
                    fit,
                    Forest.of_arrays(forests.value[fit]).probabilities(feature_matrix),
                ).to_batches()


def _get_scored_schema(examples: Examples, columns: Sequence[str]) -> str:
    return f"{examples.pairs.select(*columns).schema.toDDL()}, fit bigint, match_prob double"


def _append_scores(pairs: pa.Table, fit: int, scores: np.ndarray) -> pa.Table:
    return pairs.append_column("fit", pa.repeat(fit, len(pairs))).append_column(
        "match_prob", pa.array(scores)
    )


def _build_score_histogram(pairs: pa.Table, fit: int, scores: np.ndarray) -> pa.Table:
    histogram = tally(scores, pairs["match"].to_numpy())
    return histogram.append_column("fit", pa.repeat(fit, len(histogram)))


def _keep_top_pairs(pairs: pa.Table, fit: int, scores: np.ndarray) -> pa.Table:
    """Keep the highest-scoring pairs, including ties, in each consecutive run of the same ``train_index``."""
    run_ends = pc.run_end_encode(
        pairs["train_index"].combine_chunks()
    ).run_ends.to_numpy()
    run_lengths = np.diff(run_ends, prepend=0)
    return _append_scores(pairs, fit, scores).filter(
        scores
        == np.maximum.reduceat(scores, run_ends - run_lengths).repeat(run_lengths)
    )


def score_out_of_fold(
    examples: Examples,
    settings: TreeSettings = TreeSettings(),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return all training pairs with their ``fold`` and a ``match_prob`` from trees trained on the other folds."""
    fit_specs = [FitSpec(settings, fold) for fold in range(folds)]
    columns = examples.pairs.columns
    return cross_validate_scores(examples, fit_specs, columns, folds, seed).selectExpr(
        *columns, "match_prob", "int(fit) AS fold"
    )


def evaluate_holdout(
    classifier: PairClassifier, pairs: DataFrame, records: DataFrame, held_out: Column
) -> dict:
    """Return the train and validation ROC-AUC, and the held-out confusion counts at the minimum-cost threshold."""
    summary_df = materialize(_summarize_scores(classifier.score(pairs), held_out))
    auc_by_split = dict(
        roc_auc_from_histograms(
            summary_df.select(*SPLIT_HISTOGRAM_COLUMNS).dropna(), "side"
        )
        .select("side", "roc_auc")
        .collect()
    )
    best_df = materialize(
        with_most_probable_candidate(
            records.where(held_out),
            summary_df.where("tally IS NULL").drop(*SPLIT_HISTOGRAM_COLUMNS),
        )
    )
    metrics = compute_cost_at_threshold(
        best_df,
        "match_prob",
        select_min_cost(compute_cost_curve(best_df, "match_prob")).first().threshold,
    ).first()
    num_records = metrics.fp + metrics.fn + metrics.tp + metrics.tn
    return {
        "train_auc": auc_by_split.get(0),
        "validation_auc": auc_by_split.get(1),
        "records": num_records,
        **metrics.asDict(),
    }


def _summarize_scores(scored_df: DataFrame, held_out: Column) -> DataFrame:
    """Reduce scored pairs to score histograms per ``side`` (1 for held out), plus the top held-out pairs."""
    columns = [*PAIR_KEY, "tfidf_similarity"]
    extra_ddl = f"match_prob double, side bigint, {TALLY_SCHEMA}"
    schema = StructType.fromDDL(
        f"{scored_df.select(*columns).schema.toDDL()}, {extra_ddl}"
    ).toNullable()
    empty_table = to_arrow_schema(schema).empty_table()

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in map(pa.table, batches):
            tables = [empty_table]
            for split in pairs["side"].unique().drop_null().to_pylist():
                split_pairs = pairs.filter(pc.equal(pairs["side"], split))
                scores = split_pairs["match_prob"].to_numpy()
                tables.append(
                    _build_score_histogram(split_pairs, split, scores).rename_columns(
                        {"fit": "side"}
                    )
                )
                if split:
                    tables.append(
                        _keep_top_pairs(
                            split_pairs.select(columns), split, scores
                        ).drop("fit")
                    )
            yield from pa.concat_tables(
                tables, promote_options="default"
            ).combine_chunks().to_batches()

    return scored_df.select(
        *columns, "match_prob", "match", held_out.cast("int").alias("side")
    ).mapInArrow(summarize_partition, schema)


def compute_ablation_auc(
    classifier: PairClassifier, pairs: DataFrame
) -> dict[str | None, float | None]:
    """Return the ROC-AUC on materialized pairs with each feature in turn set to its mean; key None is the baseline."""
    means = pairs.selectExpr(
        *(f"coalesce(avg({feature}), 0D)" for feature in classifier.features)
    ).first()
    ablated_df = pairs.withColumn(
        "fixed", F.explode(F.lit([None, *classifier.features]))
    ).withColumns(
        {
            name: F.expr(f"if(fixed = '{name}', {mean}D, {name})")
            for name, mean in zip(classifier.features, means)
        }
    )
    return dict(
        roc_auc(classifier.score(ablated_df), "match_prob", ["fixed"])
        .select("fixed", "roc_auc")
        .collect()
    )


def with_most_probable_candidate(
    records: DataFrame, scored_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Left-join each labelled record to its most probable candidate; records without candidates get nulls."""
    best_df = select_best_candidate(
        scored_df, ["train_index"], PROBABILITY_ORDER, *extra_cols
    )
    return records.select("train_index", "true_company_id").join(
        best_df, "train_index", "left"
    )
