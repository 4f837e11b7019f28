"""Compute the cost of linking errors on labelled records and find the threshold that minimizes it.

``best_candidates`` has one row per record: its ``true_company_id``, its best ``candidate_company_id`` and that
candidate's score. The last two are null if there is no candidate. A linked record is a true positive (tp) if the
candidate equals its label, otherwise a false positive (fp). An unlinked record is a true negative (tn) if it is
labelled -1, otherwise a false negative (fn). A wrong link therefore never also counts as a missed link.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.operators.register import NO_MATCH

IS_CORRECT_CANDIDATE = "candidate_company_id <=> true_company_id"
HAS_TRUE_MATCH = f"NOT true_company_id <=> {NO_MATCH}"


@dataclass(frozen=True)
class Costs:
    """False positive and false negative costs, and the number of evenly spaced thresholds to sweep from 0 to 1."""

    wrong_link: int = 5
    missed_link: int = 1
    steps: int = 500

    def __post_init__(self):
        if self.steps < 2:
            raise ValueError("A sweep needs at least the thresholds 0 and 1.")

    @property
    def formula(self) -> str:
        return f"{self.wrong_link} * fp + {self.missed_link} * fn"


def with_outcome(
    best_candidates: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    """Add each record's ``outcome`` at a threshold: 'tp', 'fp', 'fn' or 'tn'."""
    linked_outcome = F.when(
        F.col(score_col) >= threshold, F.expr(f"if({IS_CORRECT_CANDIDATE}, 'tp', 'fp')")
    )
    return best_candidates.withColumn(
        "outcome", linked_outcome.otherwise(F.expr(f"if({HAS_TRUE_MATCH}, 'fn', 'tn')"))
    )


def compute_cost_at_threshold(
    best_candidates: DataFrame, score_col: str, threshold: float, costs: Costs = Costs()
) -> DataFrame:
    """Return one row with the confusion matrix counts and the cost at a threshold."""
    outcomes = ("fp", "fn", "tp", "tn")
    return (
        with_outcome(best_candidates, score_col, threshold)
        .selectExpr(
            *(f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in outcomes)
        )
        .select(
            F.lit(float(threshold)).alias("threshold"),
            F.expr(f"{costs.formula} AS cost"),
            *outcomes,
        )
    )


def min_cost_below_threshold(
    best_candidates: DataFrame, score_col: str, threshold: float, costs: Costs = Costs()
) -> int:
    """Return a lower bound on the cost at all lower thresholds, which have at least as many false positives."""
    return (
        costs.wrong_link
        * compute_cost_at_threshold(best_candidates, score_col, threshold, costs)
        .first()
        .fp
    )


def compute_link_cost(links: DataFrame, costs: Costs = Costs()) -> int:
    """Return the cost of any linker's output, where each record already has a ``company_id`` or -1."""
    return (
        compute_cost_at_threshold(
            links.selectExpr("*", f"int(company_id != {NO_MATCH}) AS _linked"),
            "_linked",
            1,
            costs,
        )
        .first()
        .cost
    )


def compute_cost_curve(
    best_candidates: DataFrame, score_col: str, costs: Costs = Costs()
) -> DataFrame:
    """Return ``step``, ``threshold``, ``cost``, ``fp``, ``fn`` and ``tp`` for every threshold of the sweep."""
    return compute_cost_curves(
        best_candidates.withColumn("variant", F.lit(0)), 1, score_col, costs
    ).drop("variant")


def compute_cost_curves(
    best_candidates: DataFrame,
    num_variants: int,
    score_col: str,
    costs: Costs = Costs(),
) -> DataFrame:
    """Return the cost curve of each zero-based ``variant``, given one input row per record and variant.

    A single pass counts records by the last step at which they are still linked. Cumulative sums over those
    counts, one row per step, produce the full curve.
    """
    last_step = costs.steps - 1
    nearest_step = f"int(rint({score_col} * {last_step}))"
    last_linked_step = f"coalesce(if({nearest_step} / {last_step} <= {score_col}, {nearest_step}, {nearest_step} - 1), -1)"
    count_exprs = (
        "1L AS links",
        f"bigint({IS_CORRECT_CANDIDATE}) AS right_links",
        f"bigint({HAS_TRUE_MATCH}) AS needed",
    )
    records = best_candidates.selectExpr(
        "variant", f"{last_linked_step} AS step", *count_exprs
    )
    grid = best_candidates.sparkSession.range(
        0, num_variants * costs.steps, numPartitions=1
    )
    zero_counts = grid.selectExpr(
        f"id DIV {costs.steps}", f"int(id % {costs.steps})", "0L", "0L", "0L"
    )
    cumulative_window = "OVER (PARTITION BY variant ORDER BY step DESC)"
    return (
        records.union(zero_counts)
        .groupBy("variant", "step")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("links", "right_links", "needed")
            )
        )
        .selectExpr(
            "variant",
            "step",
            f"sum(links - right_links) {cumulative_window} AS fp",
            f"sum(needed) OVER (PARTITION BY variant) - sum(needed) {cumulative_window} AS fn",
            f"sum(right_links) {cumulative_window} AS tp",
        )
        .where(f"step BETWEEN 0 AND {last_step}")
        .selectExpr(
            "variant",
            "step",
            f"step / {last_step} AS threshold",
            f"{costs.formula} AS cost",
            "fp",
            "fn",
            "tp",
        )
    )


def select_min_cost(curve: DataFrame) -> DataFrame:
    """Return the minimum-cost row of a cost curve, breaking ties by lowest threshold."""
    return curve.orderBy("cost", "step").limit(1)


def select_min_cost_by_fp_weight(
    curve: DataFrame, fp_weights: tuple[int, ...]
) -> DataFrame:
    """Return the minimum-cost row for each false positive cost ``fp_weight``, with false negatives costing 1."""
    return (
        curve.withColumn("fp_weight", F.explode(F.lit(list(fp_weights))))
        .groupBy("fp_weight")
        .agg(
            F.expr(
                "min(struct(fp_weight * fp + fn AS cost, step, threshold, fp, fn, tp)) AS best"
            )
        )
        .select(
            "fp_weight",
            "best.step",
            "best.threshold",
            "best.cost",
            "best.fp",
            "best.fn",
            "best.tp",
        )
    )
