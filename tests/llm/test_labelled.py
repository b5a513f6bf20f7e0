import re

from obsflow.llm.labelled import sample_labelled_texts, get_labelled_texts
from tests.llm.support import make_documents_df, make_labels_df
from tests.support.compare import values
from tests.support.plans import get_physical_plan


def test_deduplicates_texts_and_prefers_positive_label(spark):
    docs_df = make_documents_df(spark, ["copy"] * 50 + ["plain", None, "unlabelled"])
    labels_df = make_labels_df(spark, "quality", [0] * 49 + [1, 0, 0, None])

    sample_df = sample_labelled_texts(docs_df, labels_df, "quality", most_rows=100)

    assert values(sample_df, "text", "label") == [("", 0), ("copy", 1), ("plain", 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [f"text {i}" for i in range(40)])
    labels_df = make_labels_df(spark, "quality", [1] * 40)

    repartitioned_sample = values(
        sample_labelled_texts(
            docs_df, labels_df.repartition(5), "quality", most_rows=7
        ),
        "text",
    )
    coalesced_sample = values(
        sample_labelled_texts(docs_df.coalesce(1), labels_df, "quality", most_rows=7),
        "text",
    )

    assert len(repartitioned_sample) == 7
    assert repartitioned_sample == coalesced_sample


def test_texts_are_shuffled_once_with_auto_broadcast_disabled(spark):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        "copy",
        "copy",
        "copy",
        "edition",
        "other edition",
        None,
        "unlabelled",
        "no id",
    ]
    docs_df = make_documents_df(
        no_broadcast_spark, texts, [0, 0, 1, 2, 2, 3, 4, None]
    ).localCheckpoint()

    labelled_df = get_labelled_texts(
        docs_df,
        make_labels_df(no_broadcast_spark, "toxic", [0, 1, 0, 0, None]),
        "toxic",
    )

    assert (
        len(re.findall(r"Exchange\nInput .*\btext\b", get_physical_plan(labelled_df)))
        == 1
    )
    assert values(labelled_df, "text", "label") == [
        ("", 0),
        ("copy", 1),
        ("edition", 0),
        ("other edition", 0),
    ]
