"""Jobs that ingest pipe-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.operators.deliveries import Deliveries, check_headers
from namebridge.plans.parallel import map_concurrently, run_concurrently
from namebridge.queries.inputs import InputTables, union_by_origin, resolve_work_dir
from namebridge.sources.delimited import (
    MAX_RECORD_BYTES,
    DelimitedFiles,
    is_rejected,
    write_delimited,
)
from namebridge.sources.tables import get_table_schema
from namebridge.sources.versions import Versions


def load_training_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the register and the labelled names to pipe-delimited files, and read them back with their schemas.

    The round trip preserves every row and name, except that empty names and placeholders such as 'N/A' become null.
    """
    inputs = InputTables(spark, data_dir)
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/training_files"
    ).publish() as version:

        def export_and_load(table: str) -> DataFrame:
            write_delimited(inputs.table(table), f"{version.path}/{table}")
            return inputs.table(table, file=f"{version.path}/{table}")

        companies, labelled = map_concurrently(
            spark, export_and_load, ["companies", "labelled_names"]
        )
    return union_by_origin(
        {
            "companies": companies.selectExpr(
                "company_id AS record_id", "name", "bigint(NULL) AS true_company_id"
            ),
            "labelled_names": labelled.select("train_index", "name", "company_id"),
        }
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each delivered file's header contains the required columns ``test_index`` and ``name``.

    Returns one row per file, with its ``status``, column count and record count.
    """
    return check_headers(InputTables(spark, data_dir).table("name_files"))


def read_name_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the delivered files, write the valid records to a typed table, and quarantine the rest.

    Returns every record of the accepted files, keyed by ``file_id`` and ``record_no``, with ``status`` 'ok',
    'bad_key' or 'too_many_fields'.
    """
    deliveries = Deliveries.parse(InputTables(spark, data_dir).table("name_files"))
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/deliveries"
    ).publish() as version:
        run_concurrently(
            spark,
            lambda: version.write_table("records", deliveries.good_records),
            lambda: version.write_table("quarantine", deliveries.quarantine),
        )
    return deliveries.records.drop("bad_text")


def load_source_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load each source file under a directory atomically, and quarantine rejected files with their error.

    Returns one row per ``file``, regardless of name or size, with its ``status``, ``fault_record_no``, ``byte_count``
    and ``valid_bytes`` (bytes of valid UTF-8). The control totals ``loaded_records`` and ``name_length`` (sum of name
    lengths) are computed from the written table, so that senders can verify that no data was lost.
    """
    schema = get_table_schema("source_names", "test_index", "name")
    files = DelimitedFiles.parse(
        spark, data_dir, schema, max_record_bytes=max_record_bytes
    )
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/source_files"
    ).publish() as version:
        records = version.write_table("records", files.records()).frame
        report = version.write_table("files", files.report()).frame
        version.write_table("quarantine", report.where(is_rejected()))
    agg_exprs = F.expr("count(*) AS loaded_records"), F.expr(
        "sum(length(name)) AS name_length"
    )
    control_totals = records.groupBy("file").agg(*agg_exprs)
    return report.join(control_totals, "file", "left").fillna(
        0, ["loaded_records", "name_length"]
    )
