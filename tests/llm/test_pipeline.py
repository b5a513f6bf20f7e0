import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from obsflow.storage.scratch import materialise
from tests.llm.support import (
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    generate_words,
    generate_text,
)

PASSAGE = generate_text(1, 55)
CLEAN = {doc_id: generate_text(100 + doc_id, 60 + doc_id) for doc_id in range(10)}
JUNK = {doc_id: "### ".join(generate_words(doc_id, 60)) for doc_id in range(10, 20)}
TEXTS = (
    CLEAN
    | JUNK
    | {
        **{doc_id: f"Home\n{generate_text(doc_id, 50)}" for doc_id in range(20, 24)},
        24: generate_text(24, 200),
        25: generate_text(24, 200),
        26: generate_text(24, 199),
        27: f"{PASSAGE} {generate_text(27, 80)}",
        28: f"{PASSAGE} {generate_text(28, 80)}",
        29: None,
        30: "",
        31: generate_text(31, 30_000),
        32: generate_text(32, 40),
    }
)


def write_tables(spark, data_dir, ids, texts, quality_labels):
    docs_df = make_documents_df(
        spark, texts, ids, lang=[None] * len(texts), source=[None] * len(texts)
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_lines", "component_id", "place", "n_words"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, "quality", quality_labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    ids = [*TEXTS, 32, None]
    texts = [*TEXTS.values(), TEXTS[32], generate_text(33, 40)]
    docs_df = write_tables(spark, data_dir, ids, texts, [1] * 10 + [0] * 10)
    rows_by_stage = {"input": collect_sorted(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        rows_by_stage[name] = collect_sorted(docs_df)
    return rows_by_stage


def test_each_stage_takes_effect_and_preserves_clean_documents(results):
    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in results.items()
    }
    expected_texts = CLEAN | {
        doc_id: generate_text(doc_id, 50) for doc_id in range(20, 24)
    }
    expected_texts |= {27: generate_text(27, 80), 28: generate_text(28, 80)} | {
        doc_id: TEXTS[doc_id] for doc_id in (24, 31, 32)
    }

    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == [*CLEAN, *range(20, 29), 31, 32, 32, None]
    )
    assert ids_by_stage["jaccard_join"] == sorted(expected_texts)
    assert {
        row["doc_id"]: row["text"] for row in results["substring_dedup"]
    } == expected_texts


def test_stages_preserve_columns_and_keep_n_chars_accurate(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0].items()) == list(results["input"][0].items())
        assert all(row["n_chars"] == len(row["text"]) for row in results[name])


def test_packed_segments_decode_to_retained_texts(results):
    tokenizer = read_tokenizer_file(tokenizer_path("byte_bpe_50k.json")).tokenizer()
    segments = sorted(
        results["packing"], key=lambda segment: (segment["doc_id"], segment["start"])
    )
    ids = np.frombuffer(
        b"".join(segment["ids"] for segment in segments), "<u4"
    ).tolist()

    separator = tokenizer.decode([0])
    assert tokenizer.decode(ids) == "".join(
        row["text"] + separator for row in results["substring_dedup"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
