"""Cluster similar names and propagate links between them."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.edit_join import edit_distance_join
from namebridge.operators.graph import connected_components, find_nearest_sources
from namebridge.operators.index import BlockingIndex
from namebridge.operators.register import NO_MATCH
from namebridge.operators.tfidf import GramSettings
from namebridge.plans.joins import Measured, materialize_with_size, salted_join
from namebridge.plans.ordering import running_total
from namebridge.plans.parallel import map_concurrently
from namebridge.plans.staging import materialize

NEIGHBOURS_PER_PASS = 200


def find_similarity_components(
    index: BlockingIndex, floor: float, max_neighbours: int = NEIGHBOURS_PER_PASS
) -> DataFrame:
    """Return the exact ``connected_components`` of the index entries, with edges where similarity >= ``floor``.

    A dense cluster has far more edges than are needed to connect it, so each entry retrieves at most
    ``max_neighbours`` neighbours. An edge can then be missing only if both endpoints hit that limit. Those entries
    are searched again, against other components only, until no cross-component edges remain.
    """

    def find_neighbours(entries: DataFrame, target_index: BlockingIndex) -> DataFrame:
        return target_index.nearest(
            entries, max_neighbours, floor, key="company_id"
        ).drop("tfidf_similarity")

    def find_cross_edges(entries: DataFrame, bit: int) -> DataFrame:
        """Find edges between components whose numbers differ at ``bit``. Any two differ in at least one bit."""
        queries, targets = (
            entries.where(f"getbit(number, {bit}) = {bit_value}")
            for bit_value in (0, 1)
        )
        target_index = BlockingIndex.of_distinct_names(
            materialize_with_size(targets),
            grams=index.grams,
            vocabulary=index.vocabulary,
        )
        return find_neighbours(queries, target_index).drop("candidate_rank")

    neighbours = materialize(find_neighbours(index.companies.frame, index))
    roots = connected_components(neighbours.drop("candidate_rank"))
    saturated = neighbours.where(f"candidate_rank = {max_neighbours}")
    if saturated.isEmpty():
        return roots
    while True:
        entries, num_components = _assign_component_numbers(
            index.companies.frame.join(saturated, "company_id", "semi"), roots
        )
        edges_by_bit = map_concurrently(
            roots.sparkSession,
            partial(find_cross_edges, entries),
            range((num_components - 1).bit_length()),
        )
        if (
            not edges_by_bit
            or (edges := materialize(reduce(DataFrame.union, edges_by_bit))).isEmpty()
        ):
            return roots
        roots = connected_components(roots.union(edges))


def _with_cluster_id(entries: DataFrame, roots: DataFrame) -> DataFrame:
    joined = entries.join(roots, F.expr("company_id = node"), "left")
    return joined.select(
        *entries.columns, F.expr("coalesce(root, company_id) AS cluster_id")
    )


def _assign_component_numbers(
    entries: DataFrame, roots: DataFrame
) -> tuple[DataFrame, int]:
    """Return the entries with a zero-based component ``number``, along with the component count."""
    members = materialize(_with_cluster_id(entries, roots))
    components = materialize_with_size(
        members.selectExpr("cluster_id", "1L AS one").distinct()
    )
    running_counts = running_total(components.frame, "one", "cluster_id")
    component_numbers = running_counts.selectExpr(
        "cluster_id", "running_total - 1 AS number"
    )
    return (
        materialize(salted_join(members, component_numbers, "cluster_id")),
        components.rows,
    )


def cluster_by_name(
    df: DataFrame,
    key: str,
    floor: float,
    grams: GramSettings = GramSettings(),
    vocabulary: Measured | None = None,
) -> DataFrame:
    """Cluster materialized rows that are transitively connected by equal or similar non-empty clean names.

    Adds ``cluster_id`` (the cluster's lowest ``key``), ``cluster_size`` (its row count) and ``proposed_name``
    (its most frequent name). Rows with an empty name form singleton clusters. The graph has one node per
    distinct name, so duplicate names add no edges. If no ``vocabulary`` is given, one is fitted on the
    distinct names.
    """
    groups = df.where("name_clean != ''").groupBy("name_clean")
    names = materialize_with_size(
        groups.agg(F.min(key).alias("company_id"), F.expr("count(*) AS copies"))
    )
    index = BlockingIndex.of_distinct_names(names, grams=grams, vocabulary=vocabulary)
    roots = find_similarity_components(index, floor)

    members = materialize(_with_cluster_id(names.frame, roots).drop("company_id"))
    clusters = members.groupBy("cluster_id").agg(
        F.expr("sum(copies) AS cluster_size"),
        F.expr("min_by(name_clean, struct(-copies, name_clean)) AS proposed_name"),
    )
    name_clusters = salted_join(members.drop("copies"), clusters, "cluster_id")
    return salted_join(df, name_clusters, "name_clean", "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", key),
            "cluster_size": F.expr("coalesce(cluster_size, 1)"),
        }
    )


def propagate_links(names: DataFrame, linker: SimilarityLinker) -> DataFrame:
    """Suggest companies for distinct clean names by propagating existing links along single-edit edges.

    ``hops`` is the distance to the nearest linked names, or null if none is reachable. ``company_id`` is
    their company if they all agree, otherwise -1.
    """
    links = materialize(linker.link_cleaned(names).select("name_clean", "company_id"))
    sources = links.where(f"company_id != {NO_MATCH}").toDF("node", "label")
    # A shortest path never enters a linked name, so only unlinked names need to be targets.
    edges = edit_distance_join(
        links, links.where(f"company_id = {NO_MATCH}"), max_edits=1
    ).where("edits = 1")
    nearest_sources = find_nearest_sources(
        sources,
        materialize(edges.selectExpr("name_clean AS node", "target AS neighbour")),
    )
    return names.join(nearest_sources, F.expr("name_clean = node"), "left").selectExpr(
        "name_clean", f"if(lowest = highest, lowest, {NO_MATCH}) AS company_id", "hops"
    )
