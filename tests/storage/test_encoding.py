"""Tests that monotonically increasing reading ids are encoded compactly on disk."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from obsflow import catalog

NUM_ROWS = 50_000


@pytest.mark.parametrize("spec", [catalog.RAW, catalog.STAGING, catalog.ARCHIVE])
def test_increasing_ids_encode_to_under_one_byte_per_row(spark, warehouse, spec):
    source_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "5000000000 + 9 * id + pmod(hash(id), 4) AS id",
        "TIMESTAMP_NTZ '2024-03-05' AS observed_at",
    )

    stored_df = warehouse.store(spec, source_df)

    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in stored_df.inputFiles())
        < NUM_ROWS
    )
    assert sorted(stored_df.collect()) == source_df.collect()
