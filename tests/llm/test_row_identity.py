"""Tests for documents with null or duplicate IDs. All texts are synthetic."""

from pyspark.sql import functions as F

from obsflow.llm.line_dedup import drop_boilerplate_lines
from obsflow.llm.substring_dedup import (
    _SEEDS_SCHEMA,
    _pair_with_representatives,
    remove_duplicate_substrings,
)
from tests.support.compare import values

DOCUMENTS_SCHEMA = "doc_id long, text string"


def test_documents_with_null_ids_are_not_merged_on_hash_collision(spark):
    def make_hashed_texts(pattern):
        text = F.format_string(pattern, F.md5(F.col("id").cast("string")))
        return spark.range(300_000).select(F.hash(text).alias("hash"), text)

    _, menu_text, clean_text = (
        make_hashed_texts("menu\n%s")
        .join(make_hashed_texts("%s\nown words"), "hash")
        .first()
    )
    pages = [menu_text, clean_text, *(f"menu\npage {number}" for number in range(4))]
    docs = spark.createDataFrame([(None, text) for text in pages], DOCUMENTS_SCHEMA)

    actual = values(drop_boilerplate_lines(docs, F.lit("site")), "text")
    assert actual == sorted(text.removeprefix("menu\n") for text in pages)


def test_duplicate_rows_do_not_cause_join_fanout(spark):
    texts_df = spark.createDataFrame(
        [(7, 0, "a b c")] * 30, "doc long, edition int, text string"
    )
    seeds_df = spark.createDataFrame([(7, 0, 0, 3, 0, 99)] * 30, _SEEDS_SCHEMA)
    assert _pair_with_representatives(texts_df, seeds_df).count() == 29


def test_detects_duplicate_rows_across_partitions(spark):
    passage = " ".join(f"word{number}" for number in range(40))
    duplicates_df = spark.range(2, numPartitions=2).select(F.lit(7).alias("doc_id"))
    cleaned_df = remove_duplicate_substrings(
        duplicates_df.withColumn("text", F.lit(passage))
    )
    assert values(cleaned_df, "n_removed") == [40, 40]
