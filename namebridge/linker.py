"""Train, save, load and apply the end-to-end linker: blocking index, classifier and decision threshold."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.functions.cleaning import Cleaning, with_clean_name
from namebridge.functions.trees import TreeSettings
from namebridge.operators.boosting import PAIR_KEY, SAMPLE_PAIRS, Examples
from namebridge.operators.candidates import (
    LABELLED_COLUMNS,
    labelled_records,
    compute_name_features,
    build_training_matrix,
)
from namebridge.operators.classifier import SEED, PairClassifier
from namebridge.operators.costs import Costs, select_min_cost, compute_cost_curve
from namebridge.operators.decisions import (
    PROBABILITY_ORDER,
    select_best_candidate,
    apply_threshold,
    deduplicate_records,
)
from namebridge.operators.evaluation import roc_auc, with_true_company
from namebridge.operators.index import CANDIDATES, BlockingIndex
from namebridge.operators.tfidf import GramSettings
from namebridge.operators.tuning import RandomSearch
from namebridge.operators.validation import with_most_probable_candidate
from namebridge.plans.joins import Measured, compute_and_join_per_key
from namebridge.plans.parallel import map_concurrently, run_concurrently
from namebridge.sources.stages import Stages, fingerprint
from namebridge.sources.tables import SCHEMAS, require_columns
from namebridge.sources.versions import Version, Versions


@dataclass(frozen=True)
class TrainingReport:
    """Input counts and metrics of a training run, measured on the training set."""

    valid_companies: int
    records: int
    pairs: int
    recall: float | None
    roc_auc: float | None
    threshold: float
    cost: int
    fp: int
    fn: int
    tp: int


@dataclass(frozen=True)
class LinkerModel:
    """A trained linker. Nothing is fitted at inference time, and each record is linked independently."""

    index: BlockingIndex
    classifier: PairClassifier
    threshold: float
    candidates: int = CANDIDATES
    report: TrainingReport | None = None

    def link(
        self, source_df: DataFrame, keys: Sequence[str] = ("test_index",)
    ) -> DataFrame:
        """Return one link per key. A key with several names gets the best candidate across all of them.

        The columns are the keys, the number of ``candidates``, the most probable ``candidate_company_id``
        with its ``match_prob`` and ``tfidf_similarity``, and ``company_id``, which is -1 for no link.
        """
        linked_df = self.link_each(deduplicate_records(source_df, keys))
        best_df = select_best_candidate(
            linked_df, keys, PROBABILITY_ORDER, F.expr("max(candidates) AS candidates")
        )
        return self._decide(best_df)

    def link_each(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``name`` with the cleaned name and its link. Each distinct cleaned name is scored once.

        Like ``link``, this is lazy: the input is not read until an action runs, and that action scans it once.
        """
        cleaned_df = with_clean_name(df, self.index.cleaning).drop("name")
        return self._decide(
            compute_and_join_per_key(
                cleaned_df, "name_clean", self._most_probable
            ).fillna({"candidates": 0})
        )

    def _most_probable(self, names_df: DataFrame) -> DataFrame:
        scored_df = self.classifier.score(
            compute_name_features(names_df, self.index, self.candidates)
        )
        return select_best_candidate(
            scored_df,
            ["name_clean"],
            PROBABILITY_ORDER,
            F.expr("int(count(*)) AS candidates"),
        )

    def _decide(self, best_df: DataFrame) -> DataFrame:
        return apply_threshold(
            best_df.withColumn("threshold", F.lit(self.threshold)),
            "match_prob",
            self.threshold,
        )

    def save(self, path: str) -> None:
        """Publish the index, classifier and threshold as one new version under ``path``."""
        spark = self.index.companies.frame.sparkSession
        with Versions(spark, path).publish() as version:
            run_concurrently(
                spark,
                lambda: self.index.write_to(version),
                lambda: self.classifier.write_to(version),
            )
            report = self.report and asdict(self.report)
            version.manifest.update(
                threshold=self.threshold, candidates=self.candidates, report=report
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinkerModel":
        """Load the latest complete model version under ``path``."""
        return cls.read_from(Versions(spark, path).current())

    @classmethod
    def read_from(cls, version: Version) -> "LinkerModel":
        index = BlockingIndex.read_from(version)
        classifier = PairClassifier.read_from(version)
        threshold, candidates, report = (
            version.manifest[key] for key in ("threshold", "candidates", "report")
        )
        return cls(
            index,
            classifier,
            threshold,
            candidates,
            report and TrainingReport(**report),
        )


@dataclass(frozen=True)
class Linker:
    """Estimator that holds the training configuration and fits a ``LinkerModel``.

    Attributes:
        candidates: Number of candidate companies that the classifier scores for each name.
        trees: A hyperparameter search, or fixed tree settings.
        sample_pairs: Maximum number of pairs that one task trains on. Each boosting round resamples from all pairs,
            favouring those with larger errors. Increase it if tasks have more memory.
    """

    cleaning: Cleaning = Cleaning()
    grams: GramSettings = GramSettings()
    candidates: int = CANDIDATES
    trees: RandomSearch | TreeSettings = field(default_factory=RandomSearch)
    costs: Costs = Costs()
    seed: int = SEED
    sample_pairs: int = SAMPLE_PAIRS

    def fit(self, register: DataFrame, labelled: DataFrame, path: str) -> LinkerModel:
        """Train a linker and save it under ``path``, resuming from any stages that earlier runs checkpointed there."""
        return TrainingRun(self, register, labelled, path).finish()


class TrainingRun:
    """A resumable training run. A stage is skipped if a complete checkpoint exists for the same inputs.

    Attributes:
        pairing: Checkpoint scope for results derived from the training pairs, such as hyperparameter search trials.
    """

    def __init__(
        self, linker: Linker, register: DataFrame, labelled: DataFrame, path: str
    ):
        require_columns(register.columns, SCHEMAS["companies"], "The register")
        require_columns(
            labelled.columns, SCHEMAS["labelled_names"], "The table of labelled names"
        )
        self.linker = linker
        self.register = register.select(*SCHEMAS["companies"])
        self.labelled = labelled.select(*SCHEMAS["labelled_names"])
        self.path = path
        self.spark = register.sparkSession
        self.stages = Stages(self.spark, f"{path}/stages")

        register_fingerprint, labelled_fingerprint = map_concurrently(
            self.spark, fingerprint, [self.register, self.labelled]
        )
        self._indexing = self.stages.given(
            register_fingerprint, linker.cleaning, linker.grams
        )
        self.pairing = self._indexing.given(labelled_fingerprint, linker.candidates)
        self._fitting = self.pairing.given(
            linker.trees, linker.seed, linker.sample_pairs
        )

    def prepare(self) -> tuple[BlockingIndex, Measured]:
        """Run the indexing and feature stages, and return the index and the training matrix."""
        linker = self.linker
        checkpoint = self._indexing.table
        index = BlockingIndex.fit(
            self.register, linker.cleaning, linker.grams, checkpoint
        )

        def build_features() -> DataFrame:
            return build_training_matrix(
                labelled_records(self.labelled, index), index, linker.candidates
            )

        matrix, _ = run_concurrently(
            self.spark,
            lambda: self.pairing.table("features", build_features),
            lambda: index.store_vectors(checkpoint),
        )
        return index, matrix

    def finish(self) -> LinkerModel:
        """Run all stages and publish the model."""
        index, matrix = self.prepare()
        fit_stage = self._fitting.run("scores", partial(self._fit_and_score, matrix))
        classifier, report = run_concurrently(
            self.spark,
            lambda: PairClassifier.read_from(fit_stage),
            lambda: self._tune_and_report(index, fit_stage),
        )
        model = LinkerModel(
            index, classifier, report.threshold, self.linker.candidates, report
        )
        model.save(self.path)
        return model

    def _fit_and_score(self, matrix: Measured, stage: Version) -> None:
        """Fit the classifier and save it with its predicted probabilities for the training pairs."""
        examples = Examples.of(matrix, self.linker.sample_pairs)
        settings = self.linker.trees
        if isinstance(settings, RandomSearch):
            trials = settings.by_auc(examples, self.pairing)
            settings, stage.manifest["trials"] = trials.best, trials.rows()
        classifier = PairClassifier.fit(examples, settings, seed=self.linker.seed)
        scored_df = classifier.score(matrix.frame).select(
            *PAIR_KEY, *PROBABILITY_ORDER, "match"
        )
        run_concurrently(
            self.spark,
            lambda: classifier.write_to(stage),
            lambda: stage.write_table("scores", scored_df),
        )

    def _tune_and_report(
        self, index: BlockingIndex, fit_stage: Version
    ) -> TrainingReport:
        scores = fit_stage.table("scores")
        costs = self.linker.costs
        labels_df = self.labelled.selectExpr(*LABELLED_COLUMNS)

        def tune_threshold() -> dict:
            stages = self._fitting.given(fit_stage.name, costs)
            best_df = with_most_probable_candidate(labels_df, scores.frame)
            cost_curve = stages.table(
                "thresholds", lambda: compute_cost_curve(best_df, "match_prob", costs)
            )
            return select_min_cost(cost_curve.frame).drop("step").first().asDict()

        counts_df = with_true_company(labels_df, index).selectExpr(
            "count(*) AS records", "count_if(matchable) AS matchable"
        )
        threshold_metrics, counts, auc_metrics = run_concurrently(
            self.spark,
            tune_threshold,
            counts_df.first,
            roc_auc(scores.frame, "match_prob").first,
        )
        return TrainingReport(
            valid_companies=index.companies.rows,
            records=counts.records,
            pairs=scores.rows,
            recall=(
                auc_metrics.positives / counts.matchable if counts.matchable else None
            ),
            roc_auc=auc_metrics.roc_auc,
            **threshold_metrics,
        )
