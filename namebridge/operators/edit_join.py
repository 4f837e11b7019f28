"""Exact edit distance join that scales near-linearly even when names share long substrings.

If a name is split into ``max_edits + 1`` segments, any name within ``max_edits`` of it contains one segment
unchanged, at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Names are therefore joined on
their segments and then verified. A common segment such as 'holding' would produce far too many pairs. However, names
that share a segment must also have similar remainders, so oversized blocks are split again at the positions where
their names differ, until every block is small or the remainders are too short to split. No matching pair is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.plans.joins import materialize_with_size, salted_join
from namebridge.plans.parallel import estimate_task_count
from namebridge.plans.staging import materialize

MAX_BLOCK_SIZE = 200


def edit_distance_join(
    names: DataFrame, targets: DataFrame, max_edits: int, crowded: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Pair the distinct ``name_clean`` values of two DataFrames that are at most ``max_edits`` apart.

    The output columns are ``name_clean``, ``target`` and ``edits``. Blocks with more than ``crowded`` targets are
    split again, which affects performance but never the result.
    """
    probes, segments = _assign_blocks(names, targets, max_edits, crowded)
    pairs = salted_join(
        probes.select("name_clean", "block"),
        segments.select("target", "block"),
        "block",
    )
    return _filter_by_edit_distance(pairs, max_edits)


def top_k_by_edit_distance(
    records: DataFrame, companies: DataFrame, k: int, max_edits: int = 2
) -> DataFrame:
    """Return the ``k`` companies with the fewest ``edits`` per non-empty clean name, breaking ties by lowest id."""
    rank = F.row_number().over(
        Window.partitionBy("name_clean").orderBy("edits", "candidate_company_id")
    )
    return (
        _filter_by_edit_distance(
            generate_edit_candidates(records, companies, k, max_edits), max_edits
        )
        .select(
            "name_clean", "candidate_company_id", rank.alias("candidate_rank"), "edits"
        )
        .where(f"candidate_rank <= {k}")
    )


def generate_edit_candidates(
    records: DataFrame,
    companies: DataFrame,
    k: int,
    max_edits: int,
    crowded: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Pair each non-empty clean name with a bounded set of companies that includes its ``k`` nearest.

    In a block that cannot be split further, companies differ only in the few characters of ``rest`` and may all be
    within range. Each company is indexed in one sub-block per subset of these characters. A name that matches a
    company on exactly that subset is at least as close to all others in the sub-block, so only the ``k`` lowest ids
    per sub-block can reach the top ``k``.
    """
    names = records.select("name_clean").where("name_clean != ''").distinct()
    probes, segments = _assign_blocks(names, companies, max_edits, crowded)
    company_ids = companies.selectExpr(
        "name_clean AS target", "company_id AS candidate_company_id"
    )
    sub_blocks = _split_blocks_by_characters(
        segments.join(company_ids, "target"), max_edits, "array(slots)"
    )
    id_rank = F.row_number().over(
        Window.partitionBy("block").orderBy("candidate_company_id")
    )
    short_blocks = (
        sub_blocks.where("is_short")
        .select(*company_ids.columns, "block")
        .distinct()
        .withColumn("place", id_rank)
    )
    pruned_blocks = (
        sub_blocks.where("NOT is_short")
        .select(*company_ids.columns, "block")
        .union(short_blocks.where(f"place <= {k}").drop("place"))
    )
    subsets = "sequence(0, if(is_short, shiftleft(1, length(rest)) - 1, 0))"
    same_size_subsets = (
        f"filter({subsets}, subset -> bit_count(subset) = bit_count(slots))"
    )
    return salted_join(
        _split_blocks_by_characters(probes, max_edits, same_size_subsets).select(
            "name_clean", "block"
        ),
        pruned_blocks,
        "block",
    )


def _split_blocks_by_characters(
    rows: DataFrame, max_edits: int, choices: str
) -> DataFrame:
    """Split short blocks by a bitmask of positions (``slots``) in the company's ``rest`` and the ``chosen`` characters."""
    chosen_chars = "concat_ws('', filter(split(rest, ''), (character, at) -> getbit(chosen, at) = 1))"
    return (
        rows.selectExpr("*", f"length(rest) - growth <= {max_edits} AS is_short")
        .selectExpr(
            "*",
            "explode(sequence(0, if(is_short, shiftleft(1, length(rest) - growth) - 1, 0))) AS slots",
        )
        .selectExpr("*", f"explode({choices}) AS chosen")
        .withColumn(
            "block",
            F.expr(f"if(is_short, xxhash64(block, slots, {chosen_chars}), block)"),
        )
    )


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    edits = F.expr(f"levenshtein(name_clean, target, {max_edits})")
    return pairs.drop("block").withColumn("edits", edits).where("edits >= 0").distinct()


def _assign_blocks(
    names: DataFrame, targets: DataFrame, max_edits: int, crowded: int
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks that each ``name_clean`` probes and the final blocks assigned to each ``target``."""
    probes = _init_blocks(
        names, f"explode(sequence({-max_edits}, {max_edits}))", max_edits
    )
    segments = _init_blocks(targets, "0", max_edits)
    columns = ("name_clean", "block", "rest", "growth")
    probe_dfs = []
    target_dfs = []
    while True:
        segments = materialize(_cut(segments, max_edits, reach=0))
        probes = _cut(probes, max_edits, reach=max_edits)
        block_sizes = (
            segments.where(f"length(rest) > {max_edits}").groupBy("block").count()
        )
        oversized_blocks = materialize_with_size(
            block_sizes.where(f"count > {crowded}")
        )
        segments = oversized_blocks.join_to(segments, "block", "left")
        probe_dfs.append(probes.select(*columns))
        target_dfs.append(
            segments.where("count IS NULL")
            .select(*columns)
            .withColumnRenamed("name_clean", "target")
        )
        if not oversized_blocks.rows:
            return reduce(DataFrame.union, probe_dfs), reduce(
                DataFrame.union, target_dfs
            )
        split_points = materialize_with_size(
            _telling_cuts(segments.where("count IS NOT NULL"), max_edits)
        )
        segments = split_points.join_to(segments, "block")
        probes = materialize(split_points.join_to(probes, "block").distinct())


def _init_blocks(names: DataFrame, length_diff_expr: str, max_edits: int) -> DataFrame:
    """Assign names to one initial block with even split points. ``length_diff_expr`` is name minus target length."""
    split_exprs = (
        f"(length(rest) - growth) * {i} DIV {max_edits + 1} AS cut{i}"
        for i in range(1, max_edits + 1)
    )
    return (
        names.repartition(estimate_task_count(names))
        .selectExpr(
            "name_clean",
            "0L AS block",
            "name_clean AS rest",
            f"{length_diff_expr} AS growth",
        )
        .where("length(rest) >= growth")
        .selectExpr("*", *split_exprs)
    )


def _cut(rows: DataFrame, max_edits: int, reach: int) -> DataFrame:
    """Remove each segment in turn from ``rest`` and hash it into the block key, trying shifts up to ``reach``.

    At least one unchanged segment has no more edits than segments before it, and likewise after it, which prunes
    most shifts. Hash collisions only add pairs to verify.
    """
    target_length = "length(rest) - growth"
    boundaries = ", ".join(
        [
            "0",
            *(f"least(cut{i}, {target_length})" for i in range(1, max_edits + 1)),
            target_length,
        ]
    )
    return (
        rows.selectExpr(
            "*",
            f"array({boundaries}) AS edges",
            f"explode(sequence(0, {max_edits})) AS piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(-least(piece, {reach}), least(piece, {reach}))) AS shift",
        )
        .selectExpr(
            "*", "edges[piece] + shift AS low", "edges[piece + 1] + shift AS high"
        )
        .where(
            f"abs(growth - shift) <= {max_edits} - piece AND low >= 0 AND high <= length(rest)"
        )
        .selectExpr(
            "name_clean",
            f"xxhash64(block, {target_length}, piece, substr(rest, low + 1, high - low)) AS block",
            "concat(left(rest, low), substr(rest, high + 1)) AS rest",
            "growth",
        )
    )


def _telling_cuts(pieces: DataFrame, max_edits: int) -> DataFrame:
    """Choose each block's split points so that its segments are non-empty and have roughly equal entropy."""
    position_entropy = (
        pieces.selectExpr("*", "explode(sequence(1, length(rest))) AS position")
        .groupBy("block", "position", F.expr("substr(rest, position, 1)"))
        .agg(F.expr("count(*) / max(count) AS share"))
        .groupBy("block", "position")
        .agg(F.expr("1e-6 - ln(sum(share * share)) AS entropy"))
    )
    cumulative_entropy = (
        "sum(entropy) OVER (PARTITION BY block ORDER BY position) - entropy / 2"
    )
    entropy_shares = position_entropy.selectExpr(
        "block",
        f"({cumulative_entropy}) / sum(entropy) OVER (PARTITION BY block) AS share",
    )
    split_cols, split_expr = [], "0"
    for i in range(1, max_edits + 1):
        ideal_position = f"count_if(share < {i} / {max_edits + 1})"
        split_expr = f"least(greatest({ideal_position}, {split_expr} + 1), count(*) - {max_edits + 1 - i})"
        split_cols.append(F.expr(f"{split_expr} AS cut{i}"))
    return entropy_shares.groupBy("block").agg(F.expr("count(*) AS size"), *split_cols)
