"""Read and write pipe-delimited UTF-8 files with a header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.functions.delimited import (
    NULL_MARKERS,
    split_fields,
    parse_key,
    parse_name,
    unquote,
)
from namebridge.plans.joins import Measured, materialize_with_size
from namebridge.plans.staging import write_and_read
from namebridge.sources.folders import qualify_path, list_files, read_lines
from namebridge.sources.records import read_records
from namebridge.sources.tables import read_parquet

# Quotes are escaped by doubling, backslashes and whitespace are preserved, and null is written as an empty field.
CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_RECORD_BYTES = 64 << 20
# Success markers and checksum files that Spark and Hadoop write alongside data files.
MARKER_FILE_PATTERN = r"/(_SUCCESS|\.[^/]+\.crc)$"

ERROR_MESSAGES = {
    "unfinished": "was left behind by a write that did not finish",
    "not_utf8": "is not UTF-8 after its first {valid_bytes} bytes",
    "record_too_long": "has a line or record that is longer than the limit",
    "empty": "is empty, and so lacks the column(s) {columns}",
    "unclosed_quote": "opens a quote in record {record} that is never closed",
    "missing_column": "lacks the column(s) {columns}, or one of them, in its header",
    "too_many_fields": "has more fields in record {record} than in its header",
    "bad_key": "has no key in record {record}, or an id that is not an integer",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as pipe-delimited files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


@dataclass(frozen=True)
class DelimitedFiles:
    """Delimited files parsed once, in parallel. Each file is either loaded in full or rejected.

    Attributes:
        paths: Every ``file``, with its ``byte_count``.
        parsed: Every record with its ``file``, ``place``, ``fault`` and ``typed`` values; ``typed`` is null for headers.
        faults: The highest-priority ``fault`` of each invalid file, and its ``fault_place`` or ``bad_byte``.
    """

    paths: DataFrame
    parsed: DataFrame
    faults: Measured

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        path: str,
        schema: dict[str, str],
        missing: tuple[str, ...] = NULL_MARKERS,
        decimal_ids: bool = False,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> "DelimitedFiles":
        """Parse a file, or all files under a directory, resolving the ``schema`` columns from each file's own header.

        The first column is the key and is required in every record. Strings in ``missing`` are read as null. With
        ``decimal_ids``, 12.0 is read as 12, since some tools write integers that way in columns with missing values.
        Files are validated by content, regardless of name. A record or line longer than ``max_record_bytes``
        causes its file to be rejected, since a task has to hold the whole record in memory.
        """
        files_df = list_files(spark, path)
        lines_df = write_and_read(read_lines(files_df, max_record_bytes))
        unreadable = materialize_with_size(
            _find_unreadable_files(lines_df, qualify_path(spark, path))
        )
        readable_df = _drop_rejected_files(
            lines_df.select("file", "at", "value"), unreadable
        )
        records_df = write_and_read(read_records(readable_df, max_record_bytes))
        headers = materialize_with_size(_parse_headers(records_df, schema))
        parsed_df = write_and_read(
            _parse_records(
                headers.join_to(records_df, "file"), schema, missing, decimal_ids
            )
        )
        # Record boundaries are unknown after an unclosed quote, so that error takes priority over all others.
        first_error = F.expr(
            "min(struct(fault != 'unclosed_quote', place, fault)) AS first"
        )
        first_errors_df = (
            parsed_df.where("fault IS NOT NULL").groupBy("file").agg(first_error)
        )
        errors_df = first_errors_df.selectExpr(
            "file", "first.fault", "first.place AS fault_place"
        )
        return cls(
            files_df,
            parsed_df,
            materialize_with_size(
                errors_df.unionByName(unreadable.frame, allowMissingColumns=True)
            ),
        )

    def records(self) -> DataFrame:
        """Return all records from valid files, with their source ``file``."""
        records_df = self.parsed.where("typed IS NOT NULL").select("file", "typed")
        return _drop_rejected_files(records_df, self.faults).select("file", "typed.*")

    def report(self) -> DataFrame:
        """Return the ``status`` of every ``file``: 'loaded', an error code, or 'marker' for a Spark marker file.

        ``fault_record_no`` is 0 for the header. ``valid_bytes`` is how many leading bytes of ``byte_count`` are valid
        UTF-8; it is null if the file was not read to the end.
        """
        counts_df = (
            self.faults.join_to(self.parsed.select("file", "place"), "file", "left")
            .groupBy("file")
            .agg(F.expr("count_if(place < fault_place) AS earlier"))
        )
        status = F.expr("coalesce(fault, if(earlier IS NULL, 'empty', 'loaded'))")
        is_fully_read = "fault IS NULL OR fault_place IS NOT NULL"
        return (
            self.faults.join_to(self.paths, "file", "left")
            .join(counts_df, "file", "left")
            .select(
                "file",
                F.when(
                    (status != "loaded") & F.col("file").rlike(MARKER_FILE_PATTERN),
                    "marker",
                )
                .otherwise(status)
                .alias("status"),
                F.expr("if(fault IS NULL, NULL, earlier) AS fault_record_no"),
                "byte_count",
                F.expr(f"if({is_fully_read}, byte_count, bad_byte) AS valid_bytes"),
            )
        )


def is_rejected() -> Column:
    """Return a predicate that is true when a file's ``status`` is an error code."""
    return F.col("status").isin(*ERROR_MESSAGES)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    missing: tuple[str, ...] = NULL_MARKERS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``schema`` columns from a file or directory, raising ``ValueError`` if any file is malformed."""
    files = DelimitedFiles.parse(
        spark,
        path,
        schema,
        missing,
        decimal_ids=True,
        max_record_bytes=max_record_bytes,
    )
    if rejected := files.report().where(is_rejected()).orderBy("file").first():
        details = {
            "columns": ", ".join(schema),
            "record": rejected.fault_record_no,
            "valid_bytes": rejected.valid_bytes,
        }
        raise ValueError(
            f"{rejected.file} {ERROR_MESSAGES[rejected.status].format(**details)}."
        )
    return files.records().select(*schema)


def read_input(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    missing: tuple[str, ...] = NULL_MARKERS,
) -> DataFrame:
    """Read a table as Parquet if its path ends in ``.parquet``, otherwise as pipe-delimited text."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, schema)
    return read_delimited(spark, path, schema, missing)


def _find_unreadable_files(lines_df: DataFrame, root: str) -> DataFrame:
    """Return the files that are rejected before record parsing. The first unreadable line determines the error."""
    is_uncommitted = F.substr("file", F.lit(len(root))).contains("/_temporary/")
    first_bad_byte = F.expr(
        "min(struct(value IS NOT NULL, at, bad_byte)).bad_byte AS bad_byte"
    )
    error_code = (
        F.when(is_uncommitted, "unfinished")
        .when(F.isnull("bad_byte"), "record_too_long")
        .otherwise("not_utf8")
    )
    return (
        lines_df.where(F.isnull("value") | is_uncommitted)
        .groupBy("file")
        .agg(first_bad_byte)
        .withColumn("fault", error_code)
    )


def _drop_rejected_files(df: DataFrame, errors: Measured) -> DataFrame:
    return (
        errors.join_to(df, "file", "left").where("fault IS NULL").select(df.columns)
        if errors.rows
        else df
    )


def _parse_headers(records_df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Return each file's header location, field count (``width``) and 1-based column positions (0 if missing)."""
    headers_df = records_df.groupBy("file").agg(
        F.min(F.struct("place", "record")).alias("first")
    )
    column_names = F.transform(split_fields("first.record"), unquote)
    positions = F.array(
        *(F.array_position(column_names, column).cast("int") for column in schema)
    ).alias("positions")
    return headers_df.select(
        "file",
        F.expr("first.place AS header"),
        F.size(column_names).alias("width"),
        positions,
    )


def _parse_records(
    records_df: DataFrame,
    schema: dict[str, str],
    missing: tuple[str, ...],
    decimal_ids: bool,
) -> DataFrame:
    def cast_value(text: Column, dtype: str) -> Column:
        if dtype != "bigint":
            return text.cast(dtype)
        return parse_key(F.regexp_replace(text, r"\.0+\z", "") if decimal_ids else text)

    fields = (
        F.get("fields", F.col("positions")[index] - 1) for index in range(len(schema))
    )
    string_cols = (
        parse_name(unquote(field), missing).alias(column)
        for field, column in zip(fields, schema)
    )
    typed_cols = (
        cast_value(F.col("texts")[column], dtype).alias(column)
        for column, dtype in schema.items()
    )
    cast_failed = " OR ".join(
        f"texts.{column} IS NOT NULL AND typed.{column} IS NULL" for column in schema
    )
    error_expr = f"""
        CASE WHEN flaw IS NOT NULL THEN flaw
             WHEN place = header THEN if(array_contains(positions, 0), 'missing_column', NULL)
             WHEN size(fields) > width THEN 'too_many_fields'
             WHEN typed.{next(iter(schema))} IS NULL OR {cast_failed} THEN 'bad_key' END AS fault"""
    return (
        records_df.withColumn("fields", split_fields("record"))
        .withColumn("texts", F.struct(*string_cols))
        .withColumn("typed", F.struct(*typed_cols))
        .selectExpr(
            "file", "place", error_expr, "if(place = header, NULL, typed) AS typed"
        )
    )
