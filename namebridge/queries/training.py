"""Train, tune and evaluate the classifier.

Hyperparameter searches try 100 large-model configurations unless given a different ``search``. Every trial is
checkpointed in ``work_dir``, so a restarted job resumes from the completed trials.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.functions.trees import TreeSettings
from namebridge.linker import Linker, LinkerModel, TrainingRun
from namebridge.operators.boosting import PAIR_KEY, Examples
from namebridge.operators.candidates import build_training_matrix
from namebridge.operators.classifier import PairClassifier
from namebridge.operators.costs import select_min_cost, compute_cost_curve
from namebridge.operators.decisions import (
    SIMILARITY_ORDER,
    SimilarityLinker,
    select_best_candidate,
    apply_threshold,
)
from namebridge.operators.evaluation import calibration
from namebridge.operators.features import EXPENSIVE_FEATURES
from namebridge.operators.index import BlockingIndex
from namebridge.operators.tuning import FULL_SEARCH, RandomSearch, Trials
from namebridge.operators.validation import (
    evaluate_holdout,
    compute_ablation_auc,
    assign_fold,
    is_validation_record,
    with_most_probable_candidate,
    score_out_of_fold,
)
from namebridge.plans.joins import materialize_with_size
from namebridge.plans.parallel import map_concurrently
from namebridge.plans.staging import materialize
from namebridge.queries.inputs import InputTables, resolve_work_dir
from namebridge.release import load_linker, release_if_cheaper
from namebridge.sources.stages import Stages
from namebridge.sources.tables import create_small_dataframe
from namebridge.sources.versions import Versions

HYPERPARAMETER_SCHEMA = (
    "match_weight double, max_depth int, learning_rate double, trees int, "
    "min_leaf_weight double, row_share double, feature_share double, min_split_gain double"
)
COST_SCHEMA = "threshold double, cost bigint, fp bigint, fn bigint, tp bigint"

LARGE_MODEL_SETTINGS = TreeSettings(
    max_depth=8,
    learning_rate=0.1,
    trees=200,
    min_leaf_weight=1.0,
    row_share=0.8,
    feature_share=0.8,
)
TREE_COUNTS = (5, 10, 25, 50, 100, 200)


def train_linker(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
    companies_file: str | None = None,
    labelled_file: str | None = None,
) -> DataFrame:
    """Train the linker end to end, save it under ``work_dir``/linker, and report recall, ROC-AUC and cost.

    Either input may be given as a pipe-delimited file instead of a table.
    """
    inputs = InputTables(spark, data_dir)
    register = inputs.companies(companies_file)
    labelled = inputs.table("labelled_names", file=labelled_file)
    model = Linker(trees=search).fit(
        register, labelled, f"{resolve_work_dir(spark, work_dir)}/linker"
    )
    schema = f"valid_companies bigint, records bigint, pairs bigint, recall double, roc_auc double, {COST_SCHEMA}"
    return create_small_dataframe(spark, [asdict(model.report)], schema)


def load_or_train_linker(
    inputs: InputTables, work_dir: str, search: RandomSearch
) -> LinkerModel:
    """Load the linker that ``train_linker`` saved in ``work_dir``, training one first if none exists."""
    path = f"{work_dir}/linker"
    if Versions(inputs.spark, path).latest() is None:
        _create_training_run(inputs, path, search).finish()
    return LinkerModel.load(inputs.spark, path)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
) -> DataFrame:
    """Stop a training run after its features are checkpointed, resume it, and report which stages were reused.

    Returns one row per checkpointed stage. A stage is reused only if it is complete and its inputs and settings
    are unchanged.
    """
    inputs = InputTables(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/linker"
    _create_training_run(inputs, path, search).prepare()
    resumed_run = _create_training_run(inputs, path, search)
    resumed_run.finish()
    return create_small_dataframe(
        spark, resumed_run.stages.log, "stage string, row_count bigint, reused boolean"
    )


def release_linker(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
) -> DataFrame:
    """Train a challenger on 80% of the records and promote it only if its validation cost is below the champion's.

    The champion is stored in ``work_dir``/current_linker, where ``load_linker`` and the ``link`` command read it.
    If none exists, it is initialized to a similarity-only linker at its minimum-cost threshold. Returns one row per
    labelled record, with both links, the number of ``settings`` searched, the best hyperparameters, and whether the
    challenger was ``released``.
    """
    inputs = InputTables(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    is_validation = is_validation_record()
    champion_path = f"{base_dir}/current_linker"
    labelled = inputs.labelled()
    train_records = inputs.table("labelled_names").where(~is_validation)
    training_run = TrainingRun(
        Linker(trees=search),
        inputs.companies(),
        train_records,
        f"{base_dir}/challenger",
    )
    if Versions(spark, champion_path).latest() is None:
        index, _ = training_run.prepare()
        curve = compute_cost_curve(
            SimilarityLinker(index).link_each(labelled.where(~is_validation)),
            "tfidf_similarity",
        )
        SimilarityLinker(index, select_min_cost(curve).first().threshold).save(
            champion_path
        )

    champion = load_linker(spark, champion_path)
    challenger = training_run.finish()
    release_result = release_if_cheaper(
        challenger, champion_path, labelled.where(is_validation)
    )
    old_links = champion.link_each(labelled).selectExpr(
        "train_index", "company_id AS old_company_id"
    )
    best_settings = challenger.classifier.settings
    return old_links.join(challenger.link_each(labelled), "train_index").select(
        "train_index",
        "true_company_id",
        F.when(is_validation, "validation").otherwise("train").alias("split"),
        F.lit(champion.threshold).alias("old_threshold"),
        "old_company_id",
        "candidate_company_id",
        "match_prob",
        "threshold",
        "company_id",
        F.lit(search.n).alias("settings"),
        *(
            F.lit(getattr(best_settings, name)).alias(name)
            for name in ("max_depth", "learning_rate", "trees")
        ),
        F.lit(release_result.released).alias("released"),
    )


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit and save the classifier, then reload it and score every training pair.

    Returns one row per pair, with ``match`` and ``match_prob``. The scores are in-sample.
    """
    _, _, examples = _prepare_training_data(spark, data_dir)
    store = _save_classifier(
        spark,
        PairClassifier.fit(examples, settings),
        f"{resolve_work_dir(spark, work_dir)}/classifier",
    )
    return (
        PairClassifier.read_from(store.current())
        .score(examples.pairs)
        .select(*PAIR_KEY, "match", "match_prob")
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank features by their share of the total split gain, to identify expensive ones that could be dropped.

    Returns one row per feature, with its ``importance`` and 1-based rank ``place``. ``auc_drop`` is the loss in
    validation ROC-AUC when the feature is ablated. A ``costly`` feature that is low on both metrics can be dropped.
    """
    _, _, examples = _prepare_training_data(spark, data_dir)
    is_validation = is_validation_record()
    classifier = PairClassifier.fit(examples.where(~is_validation), settings)
    importances = classifier.importances()
    ablation_auc = compute_ablation_auc(classifier, examples.pairs.where(is_validation))
    rows = [
        {
            "feature": feature,
            "importance": importances[feature],
            "place": rank,
            "auc_drop": (
                None
                if ablation_auc.get(feature) is None
                else ablation_auc[None] - ablation_auc[feature]
            ),
            "costly": feature in EXPENSIVE_FEATURES,
        }
        for rank, feature in enumerate(
            sorted(importances, key=importances.get, reverse=True), start=1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, importance double, place int, auc_drop double, costly boolean",
    )


def search_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
) -> DataFrame:
    """Run a random search scored by cross-validated ROC-AUC, then refit the best model on all pairs and save it.

    Returns one row per configuration, with its ``mean_auc`` over three folds. ``is_best`` flags the selected one.
    """
    trials = _search_and_refit(
        InputTables(spark, data_dir), resolve_work_dir(spark, work_dir), search
    )
    return create_small_dataframe(
        spark,
        trials.rows(),
        f"setting_no int, {HYPERPARAMETER_SCHEMA}, mean_auc double, is_best boolean",
    )


def resume_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
) -> DataFrame:
    """Stop a search after half of its trials, resume it, and report the stored result of every trial.

    Returns one row per configuration and ``fold``, with that fold's ``roc_auc``. A trial is ``reused`` if the
    resumed search loaded it from a checkpoint.
    """
    inputs = InputTables(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir)
    planned_trials = search.trials()
    search.run_trials(
        *_load_or_build_examples(inputs, base_dir, search),
        planned_trials[: len(planned_trials) // 2],
    )
    rows = [
        setting | fold
        for setting in _search_and_refit(inputs, base_dir, search).rows()
        for fold in setting["folds"]
    ]
    result_schema = (
        "pairs bigint, matches bigint, roc_auc double, reused boolean, is_best boolean"
    )
    return create_small_dataframe(
        spark,
        rows,
        f"setting_no int, fold int, {HYPERPARAMETER_SCHEMA}, {result_schema}",
    )


def cost_driven_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: RandomSearch = FULL_SEARCH,
) -> DataFrame:
    """Run a random search scored by the end-to-end objective: linking cost on held-out records.

    Returns one row per configuration, with its minimum-cost threshold and the error counts at that threshold.
    ``is_best`` flags the selected one.
    """
    inputs = InputTables(spark, data_dir)
    examples, checkpoints = _load_or_build_examples(
        inputs, resolve_work_dir(spark, work_dir), search
    )
    record_count = inputs.labelled().count()
    rows = [
        row | {"records": record_count}
        for row in search.by_cost(examples, inputs.labelled(), checkpoints).rows()
    ]
    schema = f"setting_no int, {HYPERPARAMETER_SCHEMA}, records bigint, {COST_SCHEMA}, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def tree_count_curve(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = LARGE_MODEL_SETTINGS,
    counts: Sequence[int] = TREE_COUNTS,
) -> DataFrame:
    """Fit one large classifier on 80% of the records and evaluate it truncated to each tree count.

    Returns one row per number of ``trees``, with the train and validation ROC-AUC, and the validation error
    counts at the threshold that minimizes validation cost.
    """
    _, records, examples = _prepare_training_data(spark, data_dir)
    is_validation = is_validation_record()
    classifier = PairClassifier.fit(examples.where(~is_validation), settings)

    def evaluate(truncated: PairClassifier) -> dict:
        return {
            "trees": truncated.settings.trees,
            **evaluate_holdout(truncated, examples.pairs, records, is_validation),
        }

    tree_counts = sorted({min(count, settings.trees) for count in counts})
    rows = map_concurrently(spark, evaluate, map(classifier.first_trees, tree_counts))
    schema = f"trees int, train_auc double, validation_auc double, records bigint, {COST_SCHEMA}, tn bigint"
    return create_small_dataframe(spark, rows, schema)


def model_cost_curve(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Compute the classifier's cost curve over probability thresholds, alongside the similarity-only baseline.

    Returns one row per ``step``. ``is_best`` flags the classifier's minimum-cost threshold.
    """
    _, records, examples = _prepare_training_data(spark, data_dir)
    scored = PairClassifier.fit(examples, settings).score(examples.pairs)
    most_similar = records.join(
        select_best_candidate(examples.pairs, ["train_index"], SIMILARITY_ORDER),
        "train_index",
        "left",
    )
    baseline = compute_cost_curve(most_similar, "tfidf_similarity").selectExpr(
        "step", "cost AS similarity_cost"
    )
    curves = compute_cost_curve(
        with_most_probable_candidate(records, scored), "match_prob"
    ).join(baseline, "step")
    return curves.selectExpr(
        "*", "row_number() OVER (ORDER BY cost, step) = 1 AS is_best"
    )


def holdout_threshold_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Tune the threshold on a 20% holdout set, save the resulting linker, and link all labelled records.

    Returns one row per labelled record. Rows with ``split`` 'validation' estimate performance on new records. The
    linker is saved to ``work_dir``/holdout_linker, so it does not overwrite one trained on all records.
    """
    index, records, examples = _prepare_training_data(spark, data_dir)
    is_validation = is_validation_record()
    classifier = PairClassifier.fit(examples.where(~is_validation), settings)
    best_candidates = materialize(
        with_most_probable_candidate(records, classifier.score(examples.pairs))
    )
    threshold = (
        select_min_cost(
            compute_cost_curve(best_candidates.where(is_validation), "match_prob")
        )
        .first()
        .threshold
    )
    LinkerModel(index, classifier, threshold).save(
        f"{resolve_work_dir(spark, work_dir)}/holdout_linker"
    )
    return apply_threshold(best_candidates, "match_prob", threshold).select(
        "train_index",
        "true_company_id",
        F.when(is_validation, "validation").otherwise("train").alias("split"),
        "candidate_company_id",
        "match_prob",
        F.lit(threshold).alias("threshold"),
        "company_id",
    )


def out_of_fold_links(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return out-of-fold predictions for the labelled records, to estimate out-of-sample error and find label noise.

    A high ``match_prob`` with a low ``label_prob`` (the probability of the labelled company) suggests a wrong label.
    """
    _, records, examples = _prepare_training_data(spark, data_dir)
    extra_aggs = (
        F.expr("int(count(*)) AS candidates"),
        F.expr("max(if(match = 1, match_prob, NULL)) AS label_prob"),
    )
    return with_most_probable_candidate(
        records, score_out_of_fold(examples, settings), *extra_aggs
    ).select(
        "train_index",
        "true_company_id",
        assign_fold().alias("fold"),
        F.expr("coalesce(candidates, 0) AS candidates"),
        "candidate_company_id",
        "match_prob",
        "label_prob",
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Check calibration by comparing out-of-fold probabilities with observed match rates.

    Returns one row per probability bin of width 0.1. ``mean_prob`` and ``match_rate`` should be close.
    """
    _, _, examples = _prepare_training_data(spark, data_dir)
    return calibration(score_out_of_fold(examples, settings))


def _prepare_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[BlockingIndex, DataFrame, Examples]:
    """Return the blocking index, the cleaned labelled records and their materialized training matrix."""
    inputs = InputTables(spark, data_dir)
    index, records = inputs.index_and(inputs.labelled)
    return (
        index,
        records,
        Examples.of(materialize_with_size(build_training_matrix(records, index))),
    )


def _create_training_run(
    inputs: InputTables, path: str, search: RandomSearch
) -> TrainingRun:
    return TrainingRun(
        Linker(trees=search), inputs.companies(), inputs.table("labelled_names"), path
    )


def _load_or_build_examples(
    inputs: InputTables, work_dir: str, search: RandomSearch
) -> tuple[Examples, Stages]:
    """Return the training pairs and the trial checkpoint store, both shared with ``train_linker`` in ``work_dir``."""
    run = _create_training_run(inputs, f"{work_dir}/linker", search)
    return Examples.of(run.prepare()[1]), run.pairing


def _search_and_refit(
    inputs: InputTables, work_dir: str, search: RandomSearch
) -> Trials:
    examples, checkpoints = _load_or_build_examples(inputs, work_dir, search)
    trials = search.by_auc(examples, checkpoints)
    _save_classifier(
        inputs.spark,
        PairClassifier.fit(examples, trials.best),
        f"{work_dir}/tuned_classifier",
    )
    return trials


def _save_classifier(
    spark: SparkSession, classifier: PairClassifier, path: str
) -> Versions:
    store = Versions(spark, path)
    with store.publish() as version:
        classifier.write_to(version)
    return store
