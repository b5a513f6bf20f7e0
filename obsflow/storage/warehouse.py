"""A collection of tables stored under one root directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from obsflow.session import SCAN_DEFAULTS, set_defaults
from obsflow.storage.folder import Folder
from obsflow.storage.scratch import scratch_folder
from obsflow.storage.spec import TableSpec
from obsflow.storage.table import PublishGuard, Table


class Warehouse:
    """Access to the tables at ``<root>/<layer>/<name>``. All table state is kept in storage."""

    def __init__(
        self, spark: SparkSession, root: str, before_publish: PublishGuard | None = None
    ) -> None:
        set_defaults(spark, SCAN_DEFAULTS)
        self.spark = spark
        self.root = Folder(spark, root)
        self._before_publish = before_publish

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def open(self, spec: TableSpec) -> Table:
        """Open a table at its current version. The table need not exist yet."""
        return Table(self.root, spec, self._before_publish)

    def existing(self, specs: Iterable[TableSpec]) -> list[Table]:
        """Open the given tables and return those that exist."""
        return [table for table in map(self.open, specs) if table.exists]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        return self.open(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        table = self.open(spec)
        table.overwrite(df)
        return table.read()

    def compact(self, *specs: TableSpec) -> None:
        """Compact the given tables wherever their upsert deltas exceed the compaction thresholds."""
        for table in self.existing(specs):
            table.compact()

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the tables it writes."""
        return (self.root / "checkpoints" / job_name).path
