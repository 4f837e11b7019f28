"""Jobs that keep the register, the blocking index and the links up to date as the inputs change."""

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import with_clean_name
from namebridge.operators import changes
from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.index import BlockingIndex
from namebridge.operators.link_tables import CorrectedLinks, RevisedLinks
from namebridge.operators.register import with_company_status
from namebridge.plans.parallel import map_concurrently, run_concurrently
from namebridge.queries.inputs import InputTables, resolve_work_dir
from namebridge.sources.merged_table import MergedTable


def apply_company_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored register. The merge is idempotent.

    The latest change per company wins, with ties broken by the higher ``change_id``. Returns the non-deleted companies.
    """
    inputs = InputTables(spark, data_dir)
    state_table = MergedTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/company_states",
        changes.latest_state,
    )
    state_table.create(lambda: changes.initial_states(inputs.table("companies")))
    state_table.merge(changes.changed_states(inputs.table("company_changes")))
    return changes.living(state_table.read())


def stale_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies whose index entries are stale or missing after the register changes are applied.

    ``reason`` is 'deleted', 'invalidated', 'renamed', 'added' or 'revived'. The cause can be a change to another
    company with the same cleaned name.
    """
    inputs = InputTables(spark, data_dir)
    snapshots = (inputs.companies(), _apply_register_changes(inputs))
    before, after = map_concurrently(
        spark,
        lambda df: with_company_status(with_clean_name(df).drop("name")),
        snapshots,
    )
    return changes.stale_entries(before, after)


def refresh_blocking_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the saved index with the register changes applied, then reload it and return its vectors.

    The previous index version stays active until the new one is complete.
    """
    inputs = InputTables(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/index"
    saved_index = BlockingIndex.load_or_build(inputs.companies(), path)
    # Rebuild in full: adding or removing one company changes every IDF and every vector, so no weight can be reused.
    BlockingIndex.build(
        _apply_register_changes(inputs), path, saved_index.cleaning, saved_index.grams
    )
    return BlockingIndex.load(spark, path).vectors.frame


def relink_after_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute the stored links against the updated register, and return the records whose link changed.

    ``outcome`` is 'gained', 'lost' or 'moved'. Changed TF-IDF weights can also affect links to unmodified companies.
    """
    inputs = InputTables(spark, data_dir)
    links = RevisedLinks(spark, f"{resolve_work_dir(spark, work_dir)}/revised_links")
    _, updated_linker = run_concurrently(
        spark,
        lambda: links.start_from(
            inputs.table("source_names"), _fit_linker(inputs.companies())
        ),
        lambda: _fit_linker(_apply_register_changes(inputs)),
    )
    links.relink(updated_linker)
    return links.changes()


def merge_feed_links(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert links for the feed's new and corrected records into the stored source links.

    The latest message per record wins. ``outcome`` is 'kept', 'inserted', 'confirmed' or 'updated'.
    """
    inputs = InputTables(spark, data_dir)
    links = CorrectedLinks(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/corrected_links",
        _fit_linker(inputs.companies()),
    )
    links.start_from(inputs.table("source_names"))
    links.merge(inputs.table("name_feed"))
    return links.read()


def _apply_register_changes(inputs: InputTables) -> DataFrame:
    return changes.apply_changes(
        inputs.table("companies"), inputs.table("company_changes")
    ).drop("change_id")


def _fit_linker(companies: DataFrame) -> SimilarityLinker:
    return SimilarityLinker(BlockingIndex.fit(companies), near_misses=False)
