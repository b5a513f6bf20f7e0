"""A directory of input tables that both Spark and DuckDB can query."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Executor, Future
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.inputs import Inputs
from obsflow.sources.schemas import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.rows import Record, make_arrow_table

Query = Callable[[SparkSession, str], DataFrame]


class Dataset:
    def __init__(self, spark: SparkSession, data_dir: Path) -> None:
        self.inputs = Inputs(spark, str(data_dir))
        self._started: dict[Query, Future[DataFrame]] = {}
        self._duckdb = duckdb.connect()
        for table in SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {table} AS FROM '{self.inputs.path(table)}'"
            )

    @classmethod
    def of_rows(
        cls,
        spark: SparkSession,
        data_dir: Path,
        rows_by_table: Mapping[str, Sequence[Record]],
    ) -> Dataset:
        for table, records in {**dict.fromkeys(SCHEMAS, ()), **rows_by_table}.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[table], records), data_dir / f"{table}.parquet"
            )
        return cls(spark, data_dir)

    def start(self, query: Query, pool: Executor) -> None:
        """Submit a query in the background so that :meth:`run` can reuse its result."""
        if query not in self._started:
            self._started[query] = pool.submit(
                query, self.inputs.spark, self.inputs.data_dir
            )

    def run(self, query: Query) -> DataFrame:
        future = self._started.get(query)
        if future and not future.cancel():
            return future.result()
        return query(self.inputs.spark, self.inputs.data_dir)

    def sql(self, statement: str) -> list[Record]:
        result = self._duckdb.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def assert_agree(self, query: Query, statement: str) -> None:
        """Assert that the Spark query and the DuckDB statement return the same columns and rows."""
        result_df = self.run(query)
        assert sorted(result_df.columns) == sorted(self._duckdb.sql(statement).columns)
        assert_same_rows(result_df, self.sql(statement))


MakeDataset = Callable[..., Dataset]


def parametrize_queries_with_sql(
    queries: ModuleType, sql: ModuleType
) -> pytest.MarkDecorator:
    """Parametrize a test over each ``query`` with a SQL ``statement`` under its uppercased name."""
    params = [
        pytest.param(query, getattr(sql, name.upper()), id=name)
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and hasattr(sql, name.upper())
    ]
    return pytest.mark.parametrize(("query", "statement"), params)
