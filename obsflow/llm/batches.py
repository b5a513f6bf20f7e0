"""Apply vectorised Python functions to DataFrames in Arrow batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsflow.llm.arrays import run_offsets, to_bytes
from obsflow.llm.text import Texts
from obsflow.session import set_defaults
from obsflow.storage.scratch import scratch_folder

Columns = dict[str, np.ndarray | pa.Array]

MEBIBYTE = 1 << 20
# Estimated per-row overhead, excluding variable-length data.
_ROW_BYTES = 64
_VALUES_PER_PACKED_ROW = 4096

# Spark's default batch sizes suit short rows. With whole documents they take hundreds of megabytes.
_DOCUMENT_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    batch_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Add the columns ``func`` computes from Arrow arrays of the inputs, one result per row.

    Only the input columns are sent to Python. Output columns replace any with the same name.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    @F.arrow_udf(spark_schema)
    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, arrays), batch_bytes
        ):
            for chunk in rebatch_by_bytes(
                [_to_record_batch(func(*batch.columns), arrow_schema)], MEBIBYTE
            ):
                yield chunk.to_struct_array()

    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    result_col = temp_column_name()
    # Mark the UDF nondeterministic so a downstream filter on an output column doesn't rerun it.
    result_df = df.withColumn(result_col, compute.asNondeterministic()(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may return any number of rows."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield from rebatch_by_bytes(
                [_to_record_batch(func(batch), arrow_schema)], MEBIBYTE
            )

    return df.mapInArrow(compute, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, streamed as an iterator of batches sorted by ``order``.

    Unlike with ``applyInArrow``, a group need not fit in memory and small groups have little
    overhead. Keys must be non-null integers.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (chunk for _, group in runs(batches, keys) for chunk in func(group))
        return rebatch_by_bytes(
            (_to_record_batch(chunk, arrow_schema) for chunk in results), MEBIBYTE
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(compute, spark_schema)
    )


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by key, yielding each key with its batch slices."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns)):
                yield tuple(int(column[start]) for column in key_columns), batch[
                    start:end
                ]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch once its estimated size is at least ``batch_bytes``."""
    buffered, remaining_bytes = [], batch_bytes
    for batch in filter(len, batches):
        cum_bytes = np.cumsum(_estimate_row_bytes(batch))
        while len(cum_bytes) and cum_bytes[-1] >= remaining_bytes:
            num_rows = int(np.searchsorted(cum_bytes, remaining_bytes)) + 1
            yield pa.concat_batches([*buffered, batch[:num_rows]])
            buffered, remaining_bytes = [], batch_bytes
            batch = batch[num_rows:]
            cum_bytes = cum_bytes[num_rows:] - cum_bytes[num_rows - 1]
        if len(cum_bytes):
            buffered.append(batch)
            remaining_bytes -= cum_bytes[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def pack_arrays(name: str, group_keys: np.ndarray, **values: np.ndarray) -> Columns:
    """Group the value arrays by key and pack them into binary columns, preserving order per key.

    Spark moves a thousand numbers far more cheaply as one binary value than as an array, let alone
    as a thousand rows.
    """
    downcast_keys = group_keys.astype(np.min_scalar_type(group_keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    offsets = np.union1d(
        run_offsets(downcast_keys[order]),
        np.arange(0, len(order), _VALUES_PER_PACKED_ROW),
    )
    packed = {
        key: to_bytes(column[order], np.diff(offsets)) for key, column in values.items()
    }
    return {name: group_keys[order[offsets[:-1]]], **packed}


def unpack_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column from :func:`pack_arrays` into flat values and per-row counts."""
    packed = Texts.of(column)
    return packed.data.view(dtype), np.diff(packed.offsets) // np.dtype(dtype).itemsize


def join_results(docs: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must be unique on the join keys."""
    struct_col = temp_column_name()
    nested_df = results.select(F.struct("*").alias(struct_col))
    joined_df = docs.join(
        nested_df,
        [key == F.col(struct_col)[name] for name, key in keys.items()],
        "left",
    )
    result_cols = {
        name: F.col(struct_col)[name] for name in results.columns if name not in keys
    }
    return joined_df.withColumns(result_cols).drop(struct_col)


def row_keys() -> dict[str, Column]:
    """Return join keys that identify documents even if ids are null or shared by different texts.

    A null id falls back to a 64-bit hash of the text, since there may be very many such documents.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return {"doc": doc_key, "edition": F.hash(F.col("text"))}


def temp_column_name() -> str:
    """Return a temporary column name that can't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        is_string = pa.types.is_string(column.type) or pa.types.is_large_string(
            column.type
        )
        if is_string:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif not pa.types.is_primitive(column.type):
            sizes += column.nbytes // len(batch)
    return sizes


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _prepare_arrow_udf(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    set_defaults(spark, _DOCUMENT_DEFAULTS)
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file, so it need not be installed on them."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, "code")
    name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).absolute_path())
