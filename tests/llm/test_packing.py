from itertools import accumulate, product

import numpy as np
import pytest

from obsflow.llm.hilbert import hilbert_keys
from obsflow.llm.packing import assemble_sequences, curve_keys, pack_documents
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_packs_documents_into_fixed_length_sequences_in_hilbert_order(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy"] * 60,
        *(generate_text(n, n) for n in range(80)),
        generate_text(1, 9000),
    ]
    tokenizer = read_tokenizer_file(path).tokenizer()
    encoded = [tokenizer.encode(text or "").ids for text in texts]
    keys = [curve_keys(np.array(ids, int), np.array([len(ids)]))[0] for ids in encoded]
    expected_order = sorted(
        range(len(texts)), key=lambda doc_id: (keys[doc_id], doc_id)
    )

    segments = pack_documents(
        make_documents_df(spark, texts), path, sequence_length=100
    ).collect()
    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))

    token_stream = [token for segment in segments for token in ids_of(segment)]
    assert token_stream == [
        token for doc_id in expected_order for token in (*encoded[doc_id], 0)
    ]
    for segment, end in zip(
        segments, accumulate(segment.length for segment in segments)
    ):
        doc_token_ids = [*encoded[segment.doc_id], 0]
        assert (segment.sequence_id, segment.offset) == divmod(
            end - segment.length, 100
        )
        assert 0 < segment.length <= 100 - segment.offset
        assert (ids_of(segment), segment.doc_tokens) == (
            doc_token_ids[segment.start :][: segment.length],
            len(doc_token_ids),
        )


@pytest.mark.parametrize(
    ("copies", "last"), [(7, [64, 0] * 2), (8, [64, 0] * 3 + [9] * 4)]
)
def test_packs_all_duplicate_rows_and_pads_only_irregular_lengths(
    spark, path, copies, last
):
    docs_df = make_documents_df(spark, ["a"] * copies, [1] * (copies - 1) + [None])
    segments_df = pack_documents(
        with_conflicting_columns(docs_df, "row", "ids", "offset"),
        path,
        sequence_length=10,
    )
    sequences = collect_sorted(
        assemble_sequences(segments_df, 10, padding_id=9), "sequence_id"
    )

    assert list(map(ids_of, sequences)) == [[64, 0] * 5, last]


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(make_documents_df(spark, []), path).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    topics = np.arange(500) % 10
    ids = topics[:, None] * 100 + np.random.default_rng(1).integers(
        100, size=(500, 400)
    )
    ordered_topics = topics[np.argsort(curve_keys(ids.ravel(), np.full(500, 400)))]

    assert (ordered_topics[1:] == ordered_topics[:-1]).mean() > 0.85
