import os
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from obsflow.llm import queries, sql
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import collect_sorted
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def collect_with_labels(df, folder):
    labels_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    return [
        row | labels_by_id[row["doc_id"]]
        for row in collect_sorted(df)
        if row["doc_id"] in labels_by_id
    ]


def load_reference_tokenizer(name):
    return read_tokenizer_file(tokenizer_path(name)).tokenizer()


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "near_duplicate_documents", "boilerplate_free_documents"],
)
def test_queries_match_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = connection.sql(getattr(sql, name.upper()))

    rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
    assert_same_rows(getattr(queries, name)(spark, folder), rows)


def test_round_trip_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = load_reference_tokenizer(queries.WORD_VOCABULARY)
    rows = collect_sorted(queries.bpe_round_trip(spark, folder))

    for row, text in zip(rows, texts.values(), strict=True):
        token_ids = tokenizer.encode(text).ids
        assert row["n_tokens"] == len(token_ids)
        assert row["ids_sha256"] == sha256(np.array(token_ids, "<u4")).hexdigest()
        assert (
            row["decoded_sha256"]
            == sha256(tokenizer.decode(token_ids, False).encode()).hexdigest()
        )


def test_packed_pieces_and_token_counts_match_reference_tokenizer(spark, folder, texts):
    tokenizer = load_reference_tokenizer(queries.BYTE_VOCABULARY)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    counts = collect_sorted(queries.document_token_counts(spark, folder))

    assert [row["n_tokens"] + 1 for row in counts] == list(map(len, token_ids.values()))
    assert all(row["over_limit"] == (row["n_tokens"] > 512) for row in counts)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark, folder):
    rows = collect_with_labels(queries.toxicity_scores(spark, folder), folder)
    held_out = [row for row in rows if row["held_out"]]

    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows
    )
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) > 0.7
    assert np.mean([row["predicted"] for row in held_out if not row["toxic"]]) < 0.03


@pytest.mark.parametrize(
    ("judge", "junk_kept"),
    [(queries.quality_verdicts, 0.05), (queries.perplexity_verdicts, 0.4)],
)
def test_filters_keep_high_quality_and_drop_low_quality_documents(
    spark, folder, judge, junk_kept
):
    rows = collect_with_labels(judge(spark, folder), folder)

    assert np.mean([row["kept"] for row in rows if row["quality"]]) > 0.95
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) < junk_kept
