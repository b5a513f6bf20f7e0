"""Queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Large outputs, such as texts and token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.bpe import round_trip
from obsflow.llm.embedding_dedup import group_near_duplicates
from obsflow.llm.jaccard_join import jaccard_join
from obsflow.llm.language_model import fit_language_model
from obsflow.llm.line_dedup import drop_boilerplate_lines
from obsflow.llm.packing import pack_documents
from obsflow.llm.perplexity import filter_by_perplexity
from obsflow.llm.quality_rules import fit_quality_trees, score_quality
from obsflow.llm.substring_dedup import remove_duplicate_substrings
from obsflow.llm.token_counts import count_tokens
from obsflow.llm.tokenizer_files import tokenizer_path
from obsflow.llm.toxicity import fit_toxicity, score_toxicity
from obsflow.operators.skew import broadcast_if_small
from obsflow.storage.scratch import materialise

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, tokenizer_path(WORD_VOCABULARY)).select(
        "doc_id",
        (F.length("id_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and classifier."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_trees(docs, read_table(spark, data_dir, "labels"))
    )
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *statistics, "base_failed", "kept", "quality_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages, returning word counts and a digest of the remaining words."""
    cleaned = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalised_text = F.btrim(
        F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "), F.lit(" ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag documents by perplexity, using a model trained on those labelled good."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_ids = labels.filter(F.col("quality") == 1).select(
        "doc_id", F.lit(True).alias("trusted")
    )
    trusted_ids = broadcast_if_small(materialise(trusted_ids.distinct(), "trusted"))
    docs = docs.select("doc_id", "text", "lang").join(trusted_ids, "doc_id", "left")
    model = fit_language_model(docs.filter("trusted"))
    scored = filter_by_perplexity(docs, model, in_model=F.col("trusted"))
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    docs = read_table(spark, data_dir, "documents")
    counted = count_tokens(docs, tokenizer_path(BYTE_VOCABULARY))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9, flagging each cluster's first as kept."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that are common across documents from the same source."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), F.col("source")
    )
    dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select("doc_id", "source", "n_lines", dropped, "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_path(BYTE_VOCABULARY)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
