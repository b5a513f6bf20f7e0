from pyspark.sql import functions as F

from obsflow.llm.line_dedup import drop_boilerplate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
)


def run_line_dedup(docs_df, **options):
    return collect_sorted(drop_boilerplate_lines(docs_df, F.col("host"), **options))


def test_drops_lines_only_on_sites_where_they_exceed_max_ratio(spark):
    small_site = [
        "Menu\nfirst\n\n Menu \r",
        "second\n\nMenu",
        "Menu",
        "tie\ntie\ntie",
        "tie",
        None,
    ]
    large_site = [f"Menu\npage {n}" if n < 3 else f"page {n}" for n in range(9)]
    docs_df = make_documents_df(
        spark, small_site + large_site, host=["small"] * 6 + ["large"] * 9
    )
    rows = run_line_dedup(docs_df, max_ratio=1 / 3, min_pages=2)

    assert [row["text"] for row in rows] == [
        "first\n",
        "second\n",
        "",
        *small_site[3:5],
        "",
        *large_site,
    ]
    assert [row["dropped_lines"] for row in rows[:4]] == [[0, 3], [2], [0], []]
    assert [row["n_lines"] for row in rows[:6]] == [4, 3, 1, 3, 1, 0]


def test_small_site_texts_are_unchanged(spark):
    rows = run_line_dedup(
        make_documents_df(
            spark, EDGE_CASE_TEXTS * 3, host=["tiny"] * 3 * len(EDGE_CASE_TEXTS)
        )
    )
    assert [row["text"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS * 3]


def test_handles_long_pages_duplicate_ids_null_keys_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    texts = [
        "a\nFooter",
        "a\nFooter",
        "Footer\nb",
        long_text.replace("\n", "\nFooter\n"),
    ]
    docs_df = make_documents_df(spark, texts, [1, 1, 1, None], host=[None] * 4)
    rows = run_line_dedup(
        with_conflicting_columns(docs_df, "site", "line", "count", "dropped_lines")
    )

    assert sorted(row["text"] for row in rows) == ["a", "a", "b", long_text]
    assert {(row["site"], row["line"], row["count"]) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(make_documents_df(spark, [], host=[])) == []
