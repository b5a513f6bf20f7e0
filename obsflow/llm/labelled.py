"""Labelled training data for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import sanitized_text
from obsflow.operators.sieve import sift


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return all labelled ``text`` and ``label`` rows, deduplicated as in :func:`sample_labelled_texts`.

    Unlabelled documents are filtered out before any shuffle. Duplicates are detected by digest, so
    the remaining texts are shuffled only once, regardless of the number of labels.
    """
    valid_labels = _filter_valid_labels(labels, label_col)
    candidates, _ = sift(
        docs.select("doc_id", sanitized_text()),
        valid_labels,
        ["doc_id"],
        valid_labels.count(),
    )
    texts = candidates.withColumn("digest", F.unhex(F.sha2("text", 256)))
    by_digest = (
        texts.drop("text").join(valid_labels.hint("merge"), "doc_id").groupBy("digest")
    )
    canonical_labels = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    labelled_texts = texts.join(
        canonical_labels.hint("shuffle_hash"), ["doc_id", "digest"]
    )
    return labelled_texts.distinct().select("text", "label")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for a hash-based sample of up to ``most_rows`` documents.

    Null labels are ignored. Texts are deduplicated so that a large group of duplicates can't bias
    the classifier; conflicting labels resolve to 1. Duplicates are combined map-side before the
    shuffle, and only the sampled ids are broadcast.
    """
    valid_labels = _filter_valid_labels(labels, label_col)
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(most_rows)
    return _deduplicate_by_text(
        docs.select("doc_id", sanitized_text()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
    )


def _filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return int_labels.filter(F.col("label").isin(0, 1))


def _deduplicate_by_text(labelled_texts: DataFrame) -> DataFrame:
    return labelled_texts.groupBy("text").agg(F.max("label").alias("label"))
