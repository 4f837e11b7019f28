"""Fit many gradient-boosted tree models at once, in a few passes over the training pairs.

One pass per tree level would take thousands of Spark jobs for a deep model, and a million for a hyperparameter search.
However, nearly all candidate pairs are easy non-matches that soon stop contributing to training. Boosting therefore
runs in rounds, with one job per round for all models:

1. Each task scores its pairs with every model's current trees and samples them with a probability proportional to their
   error. Sampled pairs get inverse probability weights, which keeps all sums unbiased (Duffield, Lund and
   Thorup, "Priority Sampling", 2007; Ibragimov and Gusev, "Minimal Variance Sampling", 2019).
2. The samples are shuffled by model, and tasks grow each model's next trees on its sample.

Every sample is drawn from all pairs, and no task holds more than its partition or one sample of bounded size. Errors
change quickly at first and slowly later, so each round is four times as long as the previous one.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namebridge.functions.trees import (
    LEAF_BYTES,
    LEAF_SCHEMA,
    Forest,
    PairFeatureMatrix,
    TreeSettings,
    grow_trees,
    log_odds,
    probability,
)
from namebridge.operators.bundles import (
    Bundles,
    ArrowBatchFn,
    to_feature_matrix,
    get_bundle_positions,
)
from namebridge.plans.joins import Measured
from namebridge.plans.staging import materialize

PAIR_KEY = ("train_index", "candidate_company_id")
SAMPLE_PAIRS = 100_000
PAIRS_PER_TASK = 80_000
# Small inputs are still split into up to FEWEST_TASKS tasks, adding one task per FEWEST_PAIRS pairs.
FEWEST_TASKS, FEWEST_PAIRS = 8, 8_000
# A pair whose prediction error exceeds this is always sampled, as long as the quota allows.
HARD_EXAMPLE_ERROR = 0.2
# The first round ends when the learning rates of its trees sum to this value.
FIRST_ROUND_FRACTION = 0.25
SAMPLE_SCHEMA = "plan int, part int, pairs binary"


@dataclass(frozen=True)
class Examples:
    """Training pairs, materialized once and reused across fits.

    Pairs are sampled by position. Partitioning and sort order depend only on their ids, so the same pairs always
    produce the same trees, and the labels of held-out pairs have no effect on them.

    Attributes:
        sample_pairs: Maximum sample size per model and round. Each partition's quota is at least one pair.
        bundles: A copy that is faster to scan, for repeated fits on the same folds. It never affects results.
    """

    pairs: DataFrame
    partitions: int
    sample_pairs: int = SAMPLE_PAIRS
    bundles: Bundles | None = None

    @classmethod
    def of(cls, matrix: Measured, sample_pairs: int = SAMPLE_PAIRS) -> "Examples":
        num_partitions = 1 + max(
            matrix.rows // PAIRS_PER_TASK,
            min(matrix.rows // FEWEST_PAIRS, FEWEST_TASKS - 1),
        )
        sorted_df = matrix.frame.repartition(
            num_partitions, "train_index"
        ).sortWithinPartitions(*PAIR_KEY)
        return cls(materialize(sorted_df), num_partitions, sample_pairs)

    def where(self, condition: Column) -> "Examples":
        return replace(self, pairs=self.pairs.where(condition), bundles=None)

    def inputs(
        self, features: Sequence[str], fold: Column, columns: Sequence[str] = ("match",)
    ) -> DataFrame:
        """Select the task inputs: the ``features`` array, the given ``columns``, and ``fold``."""
        return self.pairs.select(feature_array(features), *columns, fold.alias("fold"))

    def bundled(self, features: Sequence[str], fold: Column) -> "Examples":
        return replace(
            self, bundles=Bundles.of(self.inputs(features, fold), self.partitions)
        )

    def pass_over(
        self,
        input_df: DataFrame,
        forests: list[Forest],
        folds: list[int],
        make_map_fn: Callable[[Broadcast], ArrowBatchFn],
        schema: str,
    ) -> tuple[DataFrame, list[Broadcast]]:
        """Broadcast the forests and map over ``input_df``. Return the result and the broadcasts it depends on.

        ``folds`` gives the fold of each forest. There are fewer bundles than partitions, so the forests are split
        across several tasks per bundle. Each task receives None in place of the forests assigned to other tasks.
        """
        sc = input_df.sparkSession.sparkContext
        if not (self.bundles and self.bundles.pairs.sameSemantics(input_df)):
            forests_bc = sc.broadcast([vars(forest) for forest in forests])
            return input_df.mapInArrow(make_map_fn(forests_bc), schema), [forests_bc]
        broadcasts = [
            sc.broadcast(
                [
                    vars(forest) if model_id in group else None
                    for model_id, forest in enumerate(forests)
                ]
            )
            for group in self.bundles.shares(folds)
        ]
        return (
            reduce(
                DataFrame.union,
                (self.bundles.map(make_map_fn(bc), schema) for bc in broadcasts),
            ),
            broadcasts,
        )


@dataclass(frozen=True)
class FitSpec:
    """The settings and optional held-out fold of one model to fit."""

    settings: TreeSettings
    left_out: int = -1

    @property
    def most_bytes(self) -> int:
        """Upper bound on the model size in bytes, assuming full trees. Independent of the number of pairs."""
        return self.settings.trees * 2**self.settings.max_depth * LEAF_BYTES

    def rounds(self) -> list[range]:
        """Return the tree indices of each round. A fit with fewer trees uses the same schedule, truncated."""
        ends = (
            math.ceil(
                FIRST_ROUND_FRACTION * 4**round_index / self.settings.learning_rate
            )
            for round_index in count()
        )
        boundaries = set(takewhile(lambda end: end < self.settings.trees, ends))
        return [
            range(*bounds)
            for bounds in pairwise([0, *sorted(boundaries), self.settings.trees])
        ]


# The fits that are active in a round, each with the indices of the trees to grow.
RoundPlans = list[tuple[FitSpec, range]]


def fit_boosted_trees(
    examples: Examples,
    fits: Sequence[FitSpec],
    features: Sequence[str],
    fold: Column,
    seed: int,
) -> list[pa.Table]:
    """Fit all models and return a table of leaves for each. The table is empty if a model has no training pairs."""
    input_df = examples.inputs(features, fold)
    models = [LEAF_SCHEMA.empty_table() for _ in fits]
    schedules = [fit.rounds() for fit in fits]
    for round_index in range(max(map(len, schedules))):
        active_ids = [
            model_id
            for model_id, schedule in enumerate(schedules)
            if round_index < len(schedule)
        ]
        # Sort by descending cost so that round-robin assignment balances the load across tasks.
        active_ids.sort(
            key=lambda model_id: -len(schedules[model_id][round_index])
            * fits[model_id].settings.max_depth
        )
        plans = [
            (fits[model_id], schedules[model_id][round_index])
            for model_id in active_ids
        ]
        new_leaves = _run_boosting_round(
            examples,
            input_df,
            plans,
            [models[model_id] for model_id in active_ids],
            len(features),
            seed,
        )
        for plan_id, model_id in enumerate(active_ids):
            models[model_id] = pa.concat_tables(
                [
                    models[model_id],
                    new_leaves.filter(pc.field("plan") == plan_id).drop("plan"),
                ]
            )
    return models


def _run_boosting_round(
    examples: Examples,
    input_df: DataFrame,
    plans: RoundPlans,
    models: list[pa.Table],
    num_features: int,
    seed: int,
) -> pa.Table:
    """Return the new leaves of all models, with a ``plan`` column that indexes into ``plans``."""

    def fit_next_trees(samples: pa.Table) -> pa.Table:
        plan_id = samples["plan"][0]
        fit, trees = plans[plan_id.as_py()]
        columns = (
            np.frombuffer(b"".join(samples.sort_by("part")["pairs"].to_pylist()), "<f4")
            .reshape(-1, num_features + 3)
            .T
        )
        labels, margins, sample_weights = columns[num_features:].astype(float)
        # On very large inputs even the hardest pairs are subsampled. Rescale the smallest sample weight to 1, so that a
        # few pairs cannot carry enough weight to form a leaf.
        weights = (
            np.where(labels, fit.settings.match_weight, 1.0)
            * sample_weights
            / sample_weights.min()
        )
        leaves = grow_trees(
            columns[:num_features], labels, weights, margins, fit.settings, trees, seed
        )
        return leaves.append_column("plan", pa.repeat(plan_id, len(leaves)))

    sc = input_df.sparkSession.sparkContext
    quota = max(1, examples.sample_pairs // examples.partitions)
    current_forests = [Forest(leaves, num_features) for leaves in models]
    folds = [fit.left_out for fit, _ in plans]
    samples_df, broadcasts = examples.pass_over(
        input_df,
        current_forests,
        folds,
        lambda forests: partial(_sample_partitions, plans, forests, quota, seed),
        SAMPLE_SCHEMA,
    )
    by_model = samples_df.repartitionById(
        min(len(plans), sc.defaultParallelism), "plan"
    ).groupBy("plan")
    new_leaves = by_model.applyInArrow(
        fit_next_trees, from_arrow_schema(LEAF_SCHEMA).add("plan", "integer")
    ).toArrow()
    for broadcast in broadcasts:
        broadcast.destroy()
    return new_leaves


def feature_array(features: Sequence[str]) -> Column:
    return F.array(*features).cast("array<float>").alias("features")


def _sample_partitions(
    plans: RoundPlans,
    forests: Broadcast,
    quota: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample pairs from the task's partition, or independently from each partition in a bundle."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    pairs = pa.Table.from_batches(batches)
    task_partition_id = TaskContext.get().partitionId()

    @cache
    def exclude_fold(
        fold: int,
    ) -> tuple[PairFeatureMatrix, np.ndarray, dict[int, slice]]:
        train_pairs = pairs.filter(pairs["fold"].to_numpy() != fold)
        partition_ids = (
            train_pairs["part"].to_numpy()
            if "part" in train_pairs.column_names
            else np.full(len(train_pairs), task_partition_id)
        )
        boundaries = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1))
        features = (
            to_feature_matrix(train_pairs["features"])
            if len(train_pairs)
            else np.zeros((0, 0), np.float32)
        )
        slices = {
            int(partition_ids[start]): slice(start, end)
            for start, end in pairwise(boundaries)
        }
        return (
            PairFeatureMatrix(features, get_bundle_positions(train_pairs)),
            train_pairs["match"].to_numpy(),
            slices,
        )

    for plan_id, ((fit, trees), forest_arrays) in enumerate(zip(plans, forests.value)):
        if forest_arrays is None:
            continue
        forest, (train_matrix, all_labels, slices) = Forest.of_arrays(
            forest_arrays
        ), exclude_fold(fit.left_out)
        all_margins = forest.margins(train_matrix)
        for partition_id, row_slice in slices.items():
            features, labels, margins = (
                train_matrix.features[:, row_slice],
                all_labels[row_slice],
                all_margins[row_slice],
            )
            weights = np.where(labels, fit.settings.match_weight, 1.0)
            predicted = probability(
                margins if len(forest.roots) else log_odds(labels, weights)
            )
            errors = weights * np.abs(labels - predicted)

            priorities = errors / (
                1
                - np.random.default_rng([seed, trees.start, 1 + partition_id]).random(
                    len(errors)
                )
            )
            quota_cutoff = (
                np.partition(priorities, -quota - 1)[-quota - 1]
                if len(errors) > quota
                else 0
            )
            # Lower the threshold once all errors are small, so that there are always pairs to train on.
            threshold = max(
                quota_cutoff, min(HARD_EXAMPLE_ERROR, errors.max(initial=0) / 2)
            )
            (sampled,) = (priorities > threshold).nonzero()
            sample_weights = np.maximum(1, threshold / errors[sampled])
            columns = np.column_stack(
                [
                    *features[:, sampled],
                    labels[sampled],
                    margins[sampled],
                    sample_weights,
                ]
            )
            if len(columns):
                payload = columns.astype("<f4").tobytes()
                yield pa.record_batch(
                    {
                        "plan": np.int32([plan_id]),
                        "part": np.int32([partition_id]),
                        "pairs": [payload],
                    }
                )
