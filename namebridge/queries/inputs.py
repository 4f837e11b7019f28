"""Input readers and helpers shared across jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import Cleaning, with_clean_name
from namebridge.operators.candidates import LABELLED_COLUMNS
from namebridge.operators.index import BlockingIndex, clean_records
from namebridge.operators.register import valid_companies
from namebridge.operators.tfidf import fit_vocabulary
from namebridge.plans.joins import Measured, materialize_with_size
from namebridge.plans.parallel import repartition_small_scan, run_concurrently
from namebridge.plans.staging import get_shared_dir
from namebridge.sources.delimited import read_delimited
from namebridge.sources.tables import (
    read_table,
    get_table_schema,
    stream_table,
    table_path,
)

WORK_DIR_SETTING = "spark.namebridge.workDir"
RECORD_KEYS = {
    "companies": "company_id",
    "labelled_names": "train_index",
    "source_names": "test_index",
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, table: str, *columns: str, file: str | None = None) -> DataFrame:
        """Read a table or, if ``file`` is given, a pipe-delimited file with that table's schema."""
        if file:
            return read_delimited(self.spark, file, get_table_schema(table, *columns))
        return read_table(self.spark, self.data_dir, table, *columns)

    def stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, table_path(self.data_dir, table), table)

    def companies(self, file: str | None = None) -> DataFrame:
        return repartition_small_scan(self.table("companies", file=file))

    def clean_companies(self, file: str | None = None) -> DataFrame:
        return with_clean_name(self.companies(file))

    def valid_companies(self) -> Measured:
        return materialize_with_size(valid_companies(self.clean_companies()))

    def vocabulary(self) -> Measured:
        return materialize_with_size(fit_vocabulary(self.valid_companies()))

    def labelled(self) -> DataFrame:
        """Return the labelled names, with the label column renamed to ``true_company_id``."""
        return repartition_small_scan(self.table("labelled_names")).selectExpr(
            *LABELLED_COLUMNS
        )

    def source(self, *extra_columns: str) -> DataFrame:
        """Return the deduplicated source records."""
        return repartition_small_scan(
            self.table("source_names", "test_index", "name", *extra_columns),
            distinct=True,
        )

    def messages(self, *extra_columns: str) -> DataFrame:
        """Return the deduplicated feed messages."""
        return repartition_small_scan(
            self.table("name_feed", "message_id", "name", *extra_columns), distinct=True
        )

    def all_names(self) -> DataFrame:
        """Union the register, labelled names and source records as ``origin``, ``record_id`` and ``name``."""
        tables = {
            "companies": self.companies(),
            "labelled_names": self.labelled(),
            "source_names": self.source(),
        }
        return union_by_origin(
            {
                table: df.selectExpr(f"{RECORD_KEYS[table]} AS record_id", "name")
                for table, df in tables.items()
            }
        )

    def index_and(
        self, load_records: Callable[[], DataFrame], cleaning: Cleaning = Cleaning()
    ) -> tuple[BlockingIndex, DataFrame]:
        """Fit the register's blocking index and concurrently clean the records to be matched against it."""
        index, cleaned = run_concurrently(
            self.spark,
            lambda: BlockingIndex.fit(self.companies(), cleaning),
            lambda: clean_records(load_records(), cleaning),
        )
        return index, cleaned


def union_by_origin(tables: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column position, prepending an ``origin`` column that holds each one's dictionary key."""
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{origin}' AS origin", "*") for origin, df in tables.items()),
    )


def resolve_work_dir(
    spark: SparkSession, work_dir: str | None, stable_key: str | None = None
) -> str:
    """Return a job's output directory: ``work_dir``, else the configured one, else one under the shared directory.

    The last fallback is unique per call, unless ``stable_key`` is given: calls with the same key share a directory.
    """
    default_name = (
        f"job-{(uuid5(NAMESPACE_URL, stable_key) if stable_key else uuid4()).hex}"
    )
    output_dir = (
        work_dir
        or spark.conf.get(WORK_DIR_SETTING, None)
        or f"{get_shared_dir(spark)}/{default_name}"
    )
    logging.getLogger(__name__).info("Results are stored under %s", output_dir)
    return output_dir
