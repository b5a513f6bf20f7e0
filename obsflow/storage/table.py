"""Versioned Parquet tables with atomic commits.

Spark can't merge into plain Parquet, and overwriting a path exposes a partially written table.
Each write therefore goes to a new folder and is then committed by publishing a numbered manifest
that lists the table's current folders::

    <layer>/<table>/data/<write id>/period=2024-03-25/part-*.parquet
    <layer>/<table>/versions/0000000007.json

Readers use the latest manifest. A failed write leaves an orphaned folder that is never read, and
unaffected partitions (periods) are carried over by reference without being copied.

Upserts are merge-on-read and copy no existing data: their folders are recorded as *deltas*
(``changes`` in the manifest), which override older rows by key until they are compacted.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow.functions.columns import any_of
from obsflow.functions.timestamps import date_of
from obsflow.operators.layout import (
    conform_to_schema,
    create_empty_df,
    diff_schemas,
    union_all,
    merge_schemas,
)
from obsflow.operators.merge import anti_join
from obsflow.operators.sieve import plan_key_filter_groups, sift
from obsflow.operators.spread import is_small, spread
from obsflow.session import set_defaults
from obsflow.storage.folder import Folder
from obsflow.storage.spec import UNDATED, Period, TableSpec

Watermark = int | date | datetime

# Pre-commit hook, called after the data files are written. It raises to abort the commit.
PublishGuard = Callable[[TableSpec], None]

_WATERMARK_PARSERS = {
    "bigint": int,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}
_PARTITION_COLUMN = "period"
_ROW_COUNT = "count(*)"

# A task writes one file per table partition in its input. Above this many partitions the files get
# so small that it is worth shuffling by the partition column first.
_MAX_FILES_PER_TASK = 16
# Use concurrent file writers. Otherwise Spark sorts each task's rows by the partition column and
# spills several times the output size. Each open file buffers one row group in memory.
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_FILES_PER_TASK + 1)
}
_ROW_GROUP_BYTES = 16 << 20
# Parquet v2 falls back to delta encoding for integers when dictionary encoding is ineffective.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}
# A partition fragmented by appends into more folders than this is compacted into one.
_MAX_FOLDERS_PER_PERIOD = 32
# Compaction rewrites a partition once its deltas exceed this fraction of all rows written to it,
# which bounds write amplification. Below the threshold, deltas are only merged with each other.
_COMPACTION_RATIO = 0.5
_MAX_CHANGES_PER_PERIOD = 8
# Prefiltering a partition by key is worthwhile if the key count is below this fraction of its rows.
_SPARSE_RATIO = 0.125
# Lookups discard non-matching rows. That saves a scan, so prefiltering is worthwhile for more keys.
_SPARSE_LOOKUP_RATIO = 0.5
# Merging deltas over a full partition shuffles each delta row's key and the row that it overrides.
_ROWS_MOVED_PER_CHANGE = 2


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Folder paths are relative to the table root."""

    schema: dict | None = None
    folders: dict[Period, list[str]] = field(default_factory=dict)
    adopted_path: str | None = None
    adopted_periods: list[Period] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)
    # Partition statistics, where known: rows written and each watermark column's max, as strings.
    marks: dict[Period, dict[str, str | None]] = field(default_factory=dict)
    # Delta folders and their row counts per partition, oldest first.
    changes: dict[Period, dict[str, int]] = field(default_factory=dict)
    # For partitions with deltas, where known: the statistics from before the latest delta.
    earlier_marks: dict[Period, dict[str, str | None]] = field(default_factory=dict)


class MissingTableError(LookupError):
    """The table has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one opened it."""


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance."""

    def __init__(
        self, root: Folder, spec: TableSpec, before_publish: PublishGuard | None = None
    ) -> None:
        self.spec = spec
        self._spark = root.spark
        self._before_publish = before_publish
        self._folder = root / spec.layer / spec.name
        self._versions = self._folder / "versions"
        self.version, self._contents = 0, _Manifest()
        if latest_file := self._versions.last_name("*.json"):
            self.version = int(latest_file.removesuffix(".json"))
            self._contents = _Manifest(
                **json.loads(self._versions.read_text(latest_file))
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        if not self.exists:
            raise MissingTableError(f"no table has been written to {self._folder.path}")
        return StructType.fromJson(self._contents.schema)

    @property
    def periods(self) -> list[Period]:
        """The partitions that contain data, in ascending order."""
        return sorted({*self._contents.folders, *self._contents.adopted_periods})

    @property
    def properties(self) -> Mapping[str, str]:
        """Key-value metadata that jobs committed along with their data."""
        return self._contents.properties

    def periods_of(self, df: DataFrame) -> list[Period]:
        """Collect the distinct partitions of ``df``, at most one per calendar period."""
        start_dates = df.select(self.spec.period_column()).distinct().collect()
        return sorted(start.isoformat() for (start,) in start_dates)

    def periods_since(self, start_date: date) -> list[Period]:
        """Return the partitions that may contain rows dated on or after ``start_date``."""
        return [
            period
            for period in self.periods
            if period >= self.spec.period_of(start_date)
        ]

    def periods_above(self, column: str, watermark: Watermark) -> list[Period]:
        """Return the partitions where ``column`` exceeds ``watermark`` or statistics are missing."""
        above = {
            period
            for period, value in self._known_marks(column).items()
            if value > watermark
        }
        return [p for p in self.periods if p in above or p not in self._contents.marks]

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, pruning all others."""
        requested = set(self.periods if periods is None else periods)
        changed = requested & self._contents.changes.keys()
        dfs = [self._read_base(requested - changed)]
        if changed:
            counts = {period: self._count_changes([period]) for period in changed}
            sparse = (
                changed
                if is_small(sum(counts.values()))
                else self._sparse_periods(counts)
            )
            dfs.append(self._read_changes(changed))
            for group in plan_key_filter_groups(
                {period: counts[period] for period in sparse}
            ):
                dfs.append(self._read_unchanged(group, sparse=True))
            if dense := changed - sparse:
                dfs.append(self._read_unchanged(dense, sparse=False))
        return union_all(dfs)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        recent_df = self.read(self.periods_since(start_date))
        return recent_df.filter(date_of(self.spec.dated_by) >= start_date)

    def read_above(self, column: str, watermark: Watermark) -> DataFrame:
        """Read the rows where the given watermark column exceeds ``watermark``.

        If a partition was at or below the watermark before its latest delta, only that delta is read.
        """
        periods = set(self.periods_above(column, watermark))
        parse = self._mark_parser(column)
        prev_stats = self._contents.earlier_marks
        prev_max = {
            period: prev_stats[period][column] for period in periods & prev_stats.keys()
        }
        delta_only = {
            period
            for period, value in prev_max.items()
            if value is None or parse(value) <= watermark
        }
        df = self.read(periods - delta_only)
        if delta_only:
            df = df.unionByName(self._read_changes(delta_only, newest_only=True))
        return df.filter(
            F.col(column) > F.lit(str(watermark)).cast(self.schema[column].dataType)
        )

    def read_candidates(
        self, lookup_df: DataFrame, counts: Mapping[Period, int]
    ) -> DataFrame:
        """Read a superset of the rows whose keys match ``lookup_df``, for a subsequent join.

        ``counts`` gives the number of ``lookup_df`` rows in each partition.
        """
        existing_counts = {
            period: counts[period] for period in self.periods if period in counts
        }
        sparse = self._sparse_periods(existing_counts, _SPARSE_LOOKUP_RATIO)
        df = self.read(existing_counts.keys() - sparse)
        for group in plan_key_filter_groups(
            {period: counts[period] for period in sparse}
        ):
            keys_df = lookup_df.filter(self.spec.is_in(group))
            key_count = sum(map(counts.get, group))
            df = df.unionByName(self._read_sifted(group, keys_df, key_count))
        return df

    def greatest(self, column: str) -> Watermark | None:
        """Return the maximum value written to a watermark column, or None if there is none.

        The partition statistics computed here are committed with the next write and maintained by
        upserts, so later runs scan only partitions rewritten since. Upserts never lower the value.
        """
        self._learn_marks(self.periods)
        return max(self._known_marks(column).values(), default=None)

    def estimate_rows(self) -> int:
        """Estimate the row count, including superseded rows. Scans only partitions without stats."""
        stats = self._contents.marks
        known_count = sum(
            int(period_stats[_ROW_COUNT]) for period_stats in stats.values()
        )
        periods_without_stats = [
            period for period in self.periods if period not in stats
        ]
        return known_count + (
            self.read(periods_without_stats).count() if periods_without_stats else 0
        )

    def adopt(self, path: str, schema: str) -> None:
        """Create the table from existing Parquet files without copying or modifying them.

        Each partition is read from those files until it is first rewritten.
        """
        if self.exists:
            raise FileExistsError(f"there already is a table at {self._folder.path}")
        source_path = Folder(self._spark, path).absolute_path()
        df = self._spark.read.schema(schema).parquet(source_path)
        stats = self._marks_per_period(df)
        self._publish(
            _Manifest(
                df.schema.jsonValue(),
                adopted_path=source_path,
                adopted_periods=[*stats],
                marks=stats,
            )
        )

    def ensure_columns(self, schema: StructType) -> list[str]:
        """Create the table or add any missing columns, and return the added column names.

        No data is rewritten: existing rows read as null in the new columns.
        """
        current_schema = self.schema if self.exists else StructType()
        missing_cols = diff_schemas(current_schema, schema).added
        if missing_cols:
            self._publish(
                replace(
                    self._contents,
                    schema=merge_schemas(current_schema, schema).jsonValue(),
                )
            )
        return missing_cols

    def overwrite(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the table's data and schema without shuffling the rows."""
        self._swap_in(df.schema, [self._write_files(df)], self.periods, properties)

    def write(
        self,
        df: DataFrame,
        replacing: Collection[Period] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, append ``df`` and set ``properties``."""
        self._swap_in(
            df.schema, [self._write_files(df, replacing)], replacing, properties
        )

    def append(
        self, df: DataFrame, compact: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Append rows as new files and return them as read back from storage.

        A partition that accumulates too many small files is rewritten with ``compact`` applied.
        """
        new_folders = self._write_files(df)
        self._swap_in(df.schema, [new_folders], replacing=())
        folders = self._contents.folders
        if fragmented := [
            p for p in new_folders if len(folders[p]) > _MAX_FOLDERS_PER_PERIOD
        ]:
            self.write(compact(self.read(fragmented)), replacing=fragmented)
        return self._read_files(new_folders.values(), df.schema)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key (merge-on-read). Cost scales with the input size, not the table size.

        Keys must be unique in ``df``, and a key's date must not change. The table is rewritten,
        via :meth:`merge`, only if the schemas differ.
        """
        if not self.exists or diff_schemas(self.schema, df.schema):
            self.merge(df)
            return
        if not (staged := self._write_files(df)):
            return
        manifest = self._contents
        folders = dict(manifest.folders)
        deltas = dict(manifest.changes)
        stats = dict(manifest.marks)
        prev_stats = manifest.earlier_marks | {
            p: stats[p] for p in staged if p in stats
        }
        new_stats = self._marks_per_period(self._read_files(staged.values(), df.schema))
        for period in new_stats:
            folder = staged[period]
            if period not in self.periods:
                folders[period], stats[period] = [folder], new_stats[period]
                continue
            deltas[period] = deltas.get(period, {}) | {
                folder: int(new_stats[period][_ROW_COUNT])
            }
            if period in stats:
                stats[period] = self._combined_marks(stats[period], new_stats[period])
        self._publish(
            replace(
                manifest,
                folders=folders,
                changes=deltas,
                marks=stats,
                earlier_marks=prev_stats,
            )
        )

    def compact(self, share: float = _COMPACTION_RATIO) -> None:
        """Compact partitions whose deltas exceed ``share`` of their rows. Reads are unaffected."""
        deltas = self._contents.changes
        self._learn_marks(deltas)
        row_counts = {
            period: int(self._contents.marks[period][_ROW_COUNT]) for period in deltas
        }
        if to_rewrite := [
            p for p in deltas if sum(deltas[p].values()) > share * row_counts[p]
        ]:
            self.write(self.read(to_rewrite), replacing=to_rewrite)
        deltas = self._contents.changes
        if fragmented := [
            p for p in deltas if len(deltas[p]) > _MAX_CHANGES_PER_PERIOD
        ]:
            staged = self._write_files(self._read_changes(fragmented), fragmented)
            merged_deltas = {
                p: {folder: sum(deltas[p].values())} for p, folder in staged.items()
            }
            self._publish(replace(self._contents, changes=deltas | merged_deltas))

    def merge(
        self,
        df: DataFrame,
        scope: DataFrame | None = None,
        periods: Collection[Period] | None = None,
    ) -> None:
        """Upsert rows by key, rewriting the affected partitions (copy-on-write).

        ``df`` is written first, so it is computed once, its size is known for the join with the
        existing rows, and its output folders identify the partitions to rewrite. A key's date must
        not change. If the schemas differ, all partitions are rewritten with the schema of ``df``.

        To also delete rows, pass all keys to replace or delete as ``scope``. Passing its
        ``periods`` avoids an extra scan to find them.
        """
        staged = [self._write_files(df)]
        if scope is None:
            scope, periods = self._read_files(staged[0].values(), df.schema), staged[0]
        elif periods is None:
            periods = self.periods_of(scope)
        schema_changed = not self.exists or diff_schemas(self.schema, df.schema)
        if to_rewrite := [
            period for period in self.periods if schema_changed or period in periods
        ]:
            unmatched_df = anti_join(
                self.read(to_rewrite), scope, self.spec.keys, scope.count()
            )
            staged.append(
                self._write_files(
                    conform_to_schema(unmatched_df, df.schema), to_rewrite
                )
            )
        if schema_changed or periods:
            self._swap_in(df.schema, staged, to_rewrite)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``. The whole table is rewritten."""
        retained_dfs = (
            [self.read().filter(~condition.eqNullSafe(True))] if self.exists else []
        )
        self.overwrite(union_all([df, *retained_dfs]))

    def unused_folders(self) -> list[str]:
        """List data folders this version doesn't reference: superseded or uncommitted writes.

        Nothing is deleted here, since only the operator knows when older readers have finished.
        """
        folders = [f"data/{name}" for name in (self._folder / "data").names()]
        if self.spec.dated_by is not None:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in (self._folder / parent).names()
            ]
        referenced = set().union(
            *self._contents.folders.values(), *self._contents.changes.values()
        )
        return [
            (self._folder / folder).path
            for folder in folders
            if folder not in referenced
        ]

    def _marks_per_period(self, df: DataFrame) -> dict[Period, dict[str, str | None]]:
        aggs = {name: F.max(name) for name in self.spec.marks} | {
            _ROW_COUNT: F.count("*")
        }
        stats_array = F.array(*(agg.cast("string") for agg in aggs.values()))
        stats_rows = df.groupBy(self.spec.period_column()).agg(stats_array).collect()
        return {
            start.isoformat(): dict(zip(aggs, values)) for start, values in stats_rows
        }

    def _learn_marks(self, periods: Collection[Period]) -> None:
        stats = self._contents.marks
        if periods_without_stats := [
            period for period in periods if period not in stats
        ]:
            new_stats = self._marks_per_period(self.read(periods_without_stats))
            self._contents = replace(self._contents, marks=stats | new_stats)

    def _known_marks(self, column: str) -> dict[Period, Watermark]:
        parse = self._mark_parser(column)
        raw_values = {
            period: stats[column] for period, stats in self._contents.marks.items()
        }
        return {
            period: parse(value)
            for period, value in raw_values.items()
            if value is not None
        }

    def _combined_marks(
        self, *partial_stats: Mapping[str, str | None]
    ) -> dict[str, str | None]:
        merged_stats = {
            _ROW_COUNT: str(sum(int(stats[_ROW_COUNT]) for stats in partial_stats))
        }
        for name in self.spec.marks:
            raw_values = [
                stats[name] for stats in partial_stats if stats[name] is not None
            ]
            merged_stats[name] = max(
                raw_values, key=self._mark_parser(name), default=None
            )
        return merged_stats

    def _mark_parser(self, column: str) -> Callable[[str], Watermark]:
        return _WATERMARK_PARSERS[self.schema[column].dataType.simpleString()]

    def _sparse_periods(
        self, counts: Mapping[Period, int], share: float = _SPARSE_RATIO
    ) -> set[Period]:
        """Return the partitions of unknown size or with a key count below ``share`` of their rows."""
        row_counts = {
            period: int(stats[_ROW_COUNT])
            for period, stats in self._contents.marks.items()
        }
        return {
            p
            for p in counts
            if p not in row_counts or counts[p] < share * row_counts[p]
        }

    def _read_base(self, periods: Collection[Period]) -> DataFrame:
        schema, manifest = self.schema, self._contents
        folders = [
            folder for p in sorted(periods) for folder in manifest.folders.get(p, ())
        ]
        df = self._read_files(folders, schema)
        if adopted := [
            period for period in periods if period in manifest.adopted_periods
        ]:
            external_df = self._spark.read.schema(schema).parquet(manifest.adopted_path)
            df = df.unionByName(external_df.filter(self.spec.is_in(adopted)))
        return df

    def _count_changes(self, periods: Collection[Period]) -> int:
        return sum(sum(self._contents.changes[period].values()) for period in periods)

    def _read_unchanged(self, periods: Collection[Period], sparse: bool) -> DataFrame:
        """Read the base rows of changed partitions that no delta overrides."""
        folders = [
            folder for p in sorted(periods) for folder in self._contents.changes[p]
        ]
        delta_df = self._read_files(folders, self.schema)
        delta_count = self._count_changes(periods)
        return anti_join(
            self._read_base(periods), delta_df, self.spec.keys, delta_count, sparse
        )

    def _read_sifted(
        self, periods: Collection[Period], lookup_df: DataFrame, key_count: int
    ) -> DataFrame:
        """Read rows in ``periods`` whose keys may match the ``key_count`` rows of ``lookup_df``.

        Unless it would shuffle more rows, the key prefilter is applied first and deltas are merged
        only over the remaining candidates. Each file is then scanned once.
        """
        keys = self.spec.keys
        deltas = self._contents.changes
        changed = sorted(deltas.keys() & periods)
        if key_count > _ROWS_MOVED_PER_CHANGE * (
            delta_count := self._count_changes(changed)
        ):
            return sift(self.read(periods), lookup_df, keys, key_count)[0]
        layers = [
            self._read_base(periods),
            *self._read_layers([deltas[p] for p in changed]),
        ]
        candidates_df, _ = sift(
            _union_with_layer_index(layers), lookup_df, keys, key_count
        )
        latest_first = Window.partitionBy(*keys).orderBy(F.desc("_layer"))
        # As in a full read, null keys never override base rows, and multiple deltas are deduplicated.
        is_current = (F.rank().over(latest_first) == 1) | any_of(map(F.isnull, keys))
        if multi_delta := [period for period in changed if len(deltas[period]) > 1]:
            needs_dedup = (F.col("_layer") > 0) & self.spec.is_in(multi_delta)
            is_current = F.when(
                needs_dedup, F.row_number().over(latest_first) == 1
            ).otherwise(is_current)
        flagged_df = spread(candidates_df, keys, key_count + delta_count).withColumn(
            "_current", is_current
        )
        return flagged_df.filter("_current").drop("_layer", "_current")

    def _read_changes(
        self, periods: Collection[Period], newest_only: bool = False
    ) -> DataFrame:
        """Read the latest delta row per key, optionally from only each partition's latest delta."""
        single_delta = {
            period for period in periods if len(self._contents.changes[period]) == 1
        }
        if single_delta and (multi_delta := set(periods) - single_delta):
            return union_all(
                self._read_changes(group, newest_only)
                for group in (single_delta, multi_delta)
            )
        deltas = [self._contents.changes[period] for period in sorted(periods)]
        if newest_only:
            deltas = [dict([*row_counts.items()][-1:]) for row_counts in deltas]
        layers = self._read_layers(deltas)
        if single_delta:
            return layers[0]
        delta_count = sum(sum(row_counts.values()) for row_counts in deltas)
        df = spread(_union_with_layer_index(layers), self.spec.keys, delta_count)
        row_num = F.row_number().over(
            Window.partitionBy(*self.spec.keys).orderBy(F.desc("_layer"))
        )
        return df.withColumn("_layer", row_num).filter("_layer = 1").drop("_layer")

    def _read_layers(self, deltas: Collection[Collection[str]]) -> list[DataFrame]:
        """Read delta folders as layers, oldest first. Layer n holds each partition's n-th delta."""
        folders_by_layer = zip_longest(*deltas)
        return [
            self._read_files([*filter(None, folders)], self.schema)
            for folders in folders_by_layer
        ]

    def _read_files(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = [(self._folder / folder).path for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write_files(
        self, df: DataFrame, periods: Collection[Period] = ()
    ) -> dict[Period, str]:
        """Stage ``df`` in new, uncommitted folders, one per partition."""
        folder = f"data/{uuid4().hex}"
        target = self._folder / folder
        if self.spec.dated_by is None:
            df.write.parquet(target.path)
            return {UNDATED: folder}
        output_df = df.withColumn(_PARTITION_COLUMN, self.spec.period_column())
        if len(periods) > _MAX_FILES_PER_TASK:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        set_defaults(df.sparkSession, _UNSORTED_WRITE_CONF)
        writer = output_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        if self.spec.serial_ids:
            writer = writer.options(**_DELTA_ENCODING_OPTIONS)
        writer.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in target.names()
        }

    def _swap_in(
        self,
        schema: StructType,
        staged: Sequence[Mapping[Period, str]],
        replacing: Collection[Period],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        manifest = self._contents
        folders = {
            p: paths for p, paths in manifest.folders.items() if p not in replacing
        }
        for new_folders in staged:
            folders |= {
                p: [*folders.get(p, ()), folder] for p, folder in new_folders.items()
            }
        changed = set(replacing).union(*staged)
        self._publish(
            replace(
                manifest,
                schema=schema.jsonValue(),
                folders=folders,
                adopted_periods=[
                    p for p in manifest.adopted_periods if p not in replacing
                ],
                properties={**manifest.properties, **(properties or {})},
                marks={
                    p: stats for p, stats in manifest.marks.items() if p not in changed
                },
                changes={
                    p: deltas
                    for p, deltas in manifest.changes.items()
                    if p not in replacing
                },
                earlier_marks={
                    p: stats
                    for p, stats in manifest.earlier_marks.items()
                    if p not in changed
                },
            )
        )

    def _publish(self, manifest: _Manifest) -> None:
        if self._before_publish:
            self._before_publish(self.spec)
        next_version = self.version + 1
        try:
            self._versions.publish(
                f"{next_version:010d}.json", json.dumps(asdict(manifest)).encode()
            )
        except FileExistsError as error:
            message = (
                f"{self._folder.path} was changed by another job; run this one again"
            )
            raise ConcurrentWriteError(message) from error
        self.version, self._contents = next_version, manifest


def _union_with_layer_index(layers: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
    )
