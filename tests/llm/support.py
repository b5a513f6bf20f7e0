"""Test document helpers. All texts, including the toxic and garbled ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "an ba che de el fi go ha in jo ka lu me no or pe qui ra su te ul va we yo".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "one two ",
    "It's  Dr. O'Neil,they'll say.'s 12,345.6 ...!!\n\n  next \r\nline\t\ttab",
    "aaaaaaa bbbb aaaaaaaa ======= ababababa",
    "x<|endoftext|> y <|startoftext|><|endoftext|>z <|ENDOFTEXT|>",
    "naïve café café İstanbul ΟΔΟΣ Straße ﬁn Привет 你好世界 🙂🙂 ª º µ ² × ÷",
    "a\xa0 b \xa0c  d　 e\x85 f\x1c g \x00 h▁ i   j",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, with short words more frequent than long ones."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **extra_columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame. IDs start at 0 unless provided."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_labels_df(
    spark: SparkSession, label_col: str, labels: Sequence[int | None]
) -> DataFrame:
    ids = pa.array(range(len(labels)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, label_col: pa.array(labels, pa.int32())})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names conflict with those an operator uses itself."""
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts in ascending key order, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
