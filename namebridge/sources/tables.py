"""Schemas and readers for the input tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "companies": {"company_id": "bigint", "name": "string"},
    "labelled_names": {
        "train_index": "bigint",
        "name": "string",
        "company_id": "bigint",
    },
    "source_names": {
        "test_index": "bigint",
        "name": "string",
        "source_system": "string",
    },
    "name_files": {"file_id": "bigint", "file_name": "string", "file_text": "string"},
    "company_changes": {
        "change_id": "bigint",
        "company_id": "bigint",
        "change_kind": "string",
        "name": "string",
        "changed_at": "timestamp",
    },
    "name_feed": {
        "message_id": "bigint",
        "test_index": "bigint",
        "name": "string",
        "source_system": "string",
        "memo": "string",
        "sent_at": "timestamp",
        "received_at": "timestamp",
    },
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` if a required column is missing. Extra columns are allowed."""
    actual = list(actual)
    if missing := [column for column in required if column not in actual]:
        raise ValueError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {actual}."
        )


def read_parquet(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Read and cast the ``schema`` columns of a Parquet table, raising ``ValueError`` if any is missing."""
    df = spark.read.parquet(path)
    require_columns(df.columns, schema, path)
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in schema.items()
        )
    )


def get_table_schema(table: str, *columns: str) -> dict[str, str]:
    """Return the schema of an input table, limited to ``columns`` if given."""
    return {column: SCHEMAS[table][column] for column in columns or SCHEMAS[table]}


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read an input table from ``data_dir``, limited to ``columns`` if given."""
    return read_parquet(
        spark, table_path(data_dir, table), get_table_schema(table, *columns)
    )


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files of an input table as they arrive. ``path`` may be a directory or a single file."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(hadoop_path):
        # The file stream source treats a plain path as a directory, but a glob pattern can match a single file.
        path = (
            f"{hadoop_path.getParent().toString() or '.'}/{{{hadoop_path.getName()}}}"
        )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )
