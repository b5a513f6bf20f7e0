"""Utilities for comparing schemas and reshaping DataFrames."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


@dataclass(frozen=True)
class SchemaDiff:
    """The names of the columns that differ between two schemas. Falsy if there are none."""

    added: list[str]
    dropped: list[str]
    retyped: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def diff_schemas(old: StructType, new: StructType) -> SchemaDiff:
    """Return the changes from ``old`` to ``new``, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in old}
    new_types = {field.name: field.dataType.simpleString() for field in new}
    return SchemaDiff(
        added=[name for name in new_types if name not in old_types],
        dropped=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    )


def merge_schemas(existing: StructType, target: StructType) -> StructType:
    """Merge two schemas, taking column order from ``target`` and types from ``existing``."""
    fields = {field.name: field for field in (*target, *existing)}
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with nulls and dropping extra ones."""
    source_types = dict(df.dtypes)
    exprs = []
    for field in schema:
        name = f"`{field.name}`"
        dtype = field.dataType.simpleString()
        if field.name not in source_types:
            exprs.append(f"CAST(NULL AS {dtype}) AS {name}")
        elif source_types[field.name] != dtype:
            exprs.append(f"CAST({name} AS {dtype}) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)


def explode_matching_labels(
    df: DataFrame, label_col: str, conditions: Iterable[tuple[str | Column, Column]]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in ``label_col``."""
    labels = F.array(
        *(F.when(condition, F.lit(label)) for label, condition in conditions)
    )
    return df.withColumn(label_col, F.explode(labels)).filter(F.isnotnull(label_col))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are eliminated."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create one row of literals. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).withColumns(values).select(*values)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used for published metrics."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
