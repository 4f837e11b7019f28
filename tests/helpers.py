"""Helpers for reading and writing small test tables and comparing results."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from namebridge.sources.tables import SCHEMAS, create_small_dataframe

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    columns = [column.split()[0] for column in schema.split(",")]
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_rows(data_dir: str | Path, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to a data directory as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    result: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-10,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within an absolute tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
            ],
        )

    actual = sort_rows(
        collect_rows(result) if isinstance(result, DataFrame) else result
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def random_texts(
    fragments: Iterable[str], count: int, longest: int, seed: int = 1
) -> list[str]:
    """Generate random strings from a small set of fragments, so that otherwise rare combinations occur often."""
    rng, fragments = random.Random(seed), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]
