"""Pipeline from raw documents to training sequences: filter, deduplicate three ways, and pack.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
and stages that modify the text also update ``n_chars``. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.batches import MEBIBYTE, temp_column_name
from obsflow.llm.jaccard_join import jaccard_join
from obsflow.llm.line_dedup import drop_boilerplate_lines
from obsflow.llm.packing import pack_documents
from obsflow.llm.quality_rules import fit_quality_trees, score_quality
from obsflow.llm.queries import BYTE_VOCABULARY, read_table
from obsflow.llm.substring_dedup import remove_duplicate_substrings
from obsflow.llm.tokenizer_files import tokenizer_path
from obsflow.storage.scratch import materialise

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Struct column that protects a document's other columns from name collisions with operator output.
_EXTRA_COLUMNS = temp_column_name()


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The decision trees are trained on the ``labels`` table in ``sf_dir``.
    """
    trees = fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_extra_columns(
        score_quality(_pack_extra_columns(docs), trees).filter("kept"), docs
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, and drop documents left blank."""
    cleaned = drop_boilerplate_lines(
        _pack_extra_columns(docs), F.col(_EXTRA_COLUMNS)["source"]
    )
    return _drop_empty_and_update_length(_unpack_extra_columns(cleaned, docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    If rows share that ID, the one whose text sorts last is kept. Rows with a null ID are dropped.
    """
    canonical_docs = jaccard_join(_pack_extra_columns(docs)).filter(
        F.col("doc_id") == F.col("component_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    return _unpack_extra_columns(
        canonical_docs.withColumn("place", row_number).filter("place = 1"), docs
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and drop documents left blank."""
    return _drop_empty_and_update_length(
        _unpack_extra_columns(
            remove_duplicate_substrings(_pack_extra_columns(docs)), docs
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 1,024 tokens."""
    # Use small batches because the earlier stages have grown the executor heaps.
    return pack_documents(
        docs, tokenizer_path(BYTE_VOCABULARY), batch_bytes=6 * MEBIBYTE
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name, bulky=True)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (F.col(f"`{name}`") for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias(_EXTRA_COLUMNS))


def _unpack_extra_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select("text", f"{_EXTRA_COLUMNS}.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _drop_empty_and_update_length(docs: DataFrame) -> DataFrame:
    """Drop blank documents and recompute ``n_chars`` if the column is present."""
    non_blank_docs = docs.filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return non_blank_docs
    return non_blank_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
