"""Helpers for building small DataFrames and comparing results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.sources.tables import TABLE_SCHEMAS, get_table_path


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection.execute(statement)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names and rows match DuckDB within float tolerance; return row count."""
    cursor = run_sql(data_dir, statement)
    assert df.columns == [column[0] for column in cursor.description]
    expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(cursor.fetchall())
    ]
    assert collect_sorted(df) == expected
    return len(expected)


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}
