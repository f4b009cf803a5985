"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import Executor, Future
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cellcast import statements
from cellcast.catalog import all_queries
from cellcast.sources.files import MetadataFolder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit() -> AbstractContextManager:
    """Simulate a crash after a job writes its data but before it commits."""
    return mock.patch.object(MetadataFolder, "publish_text", side_effect=SimulatedCrash)


class QueryRunner:
    """Runs queries concurrently, since a single query on the small test tables leaves most cores idle."""

    def __init__(self, spark: SparkSession, pool: Executor):
        self._spark, self._pool = spark, pool
        self._queries = all_queries()
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, name: str, data_dir: str) -> None:
        if (name, data_dir) not in self._started:
            query = self._queries[name]
            self._started[name, data_dir] = self._pool.submit(
                lambda: query(self._spark, data_dir).toArrow()
            )

    def result(self, name: str, data_dir: str) -> pa.Table:
        self.start(name, data_dir)
        return self._started.pop((name, data_dir)).result()


def make_arrow_table(
    records: Iterable[Sequence | dict], schema: StructType | str
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dicts = [
        record if isinstance(record, dict) else dict(zip(struct.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(struct))


def table(
    spark: SparkSession, records: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_named_statement(name: str, data_dir: str) -> pa.Table:
    """Load one of the library's SQL statements by name and run it in DuckDB."""
    return run_sql(statements.load(name), data_dir)


def _sort_canonically(result: pa.Table) -> pa.Table:
    exact_columns = {
        field.name: result[field.name]
        for field in result.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_columns = {
        name: pc.round(result[name], 5)
        for name in result.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return result.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing floats with a tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(
        expected.select(actual.column_names)
    )
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        mismatches = np.flatnonzero(~matches.astype(bool))[:3]
        assert not len(
            mismatches
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
