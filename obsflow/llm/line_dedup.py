"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import join_results, row_keys, temp_column_name
from obsflow.operators.skew import salted_join
from obsflow.storage.scratch import materialise

_WHITE_SPACE = " \t\x0b\x0c\r"


def drop_boilerplate_lines(
    docs: DataFrame, host: Column, max_ratio: float = 0.02, min_pages: int = 4
) -> DataFrame:
    """Remove lines from each ``text`` that appear on more than ``max_ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, or small sites would lose all content.
    Lines are trimmed, compared by 64-bit hash, and counted once per page. Blank lines and lines at
    exactly the ratio are kept. Adds ``n_lines`` (the original line count) and ``dropped_lines``
    (zero-based indices). Texts are shuffled at most once, and never by host.

    Every row counts as a page, including duplicates and rows with a null id or no text. Null text
    becomes empty, and empty text has no lines. Pages without a host are treated as one site.
    """
    keys = row_keys() | {"site": F.xxhash64(host)}
    line_hashes = F.transform(_split_lines(), _line_hash).alias("lines")
    pages = docs.select(*(key.alias(name) for name, key in keys.items()), line_hashes)
    pages = materialise(pages, "line-hashes", bulky=True)
    boilerplate = materialise(
        _find_boilerplate_lines(pages, max_ratio, min_pages), "boilerplate", bulky=True
    )

    indexed_lines = pages.select(*keys, F.posexplode("lines").alias("number", "line"))
    matched_lines = salted_join(
        indexed_lines, boilerplate, ["site", "line"], [*keys], counts=boilerplate
    )
    dropped_lines = matched_lines.groupBy(*keys).agg(
        F.sort_array(F.collect_set("number")).alias("dropped_lines")
    )

    lines_col = temp_column_name()
    annotated_docs = join_results(docs, dropped_lines, **keys).withColumns(
        {
            lines_col: _split_lines(),
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
        }
    )
    retained_idx = F.array_except(
        F.transform(lines_col, lambda _, i: i), "dropped_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_idx, lambda i: F.get(lines_col, i)), "\n"
    )
    return annotated_docs.withColumns(
        {"text": cleaned_text, "n_lines": F.size(lines_col).cast("long")}
    ).drop(lines_col)


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's frequent lines, with the ``count`` of pages that contain them."""
    page_lines = pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    frequent_lines = (
        page_lines.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    site_counts = pages.groupBy("site").count()
    site_totals = site_counts.withColumnRenamed("count", "site_pages")
    line_stats = salted_join(
        frequent_lines, site_totals, ["site"], ["line"], counts=site_counts
    )
    return line_stats.filter(F.col("count") / F.col("site_pages") > max_ratio).drop(
        "site_pages"
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))
