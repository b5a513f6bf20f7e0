"""Check that ranking daily rows scales by adding tasks rather than increasing task size."""

from unittest.mock import patch

from obsflow import catalog
from obsflow.plans.models import DAILY_METRICS
from obsflow.plans.transform import rebuild_marts
from obsflow.storage.table import Table
from tests.support.compare import values
from tests.support.plans import get_shuffle_partition_counts


def test_extreme_days_ranking_uses_one_shuffle_with_bounded_partitions(
    spark, warehouse, small_tasks
):
    daily_df = spark.range(120).selectExpr(
        "concat('Town ', id % 10) AS city_name",
        "date_add(DATE '2024-03-01', int(id div 10)) AS observation_date",
        *(f"double(id div 10) AS {name}" for name in DAILY_METRICS),
    )
    warehouse.store(catalog.DAILY, daily_df)

    with patch.object(
        Table, "overwrite", autospec=True, side_effect=Table.overwrite
    ) as overwrite_spy:
        rebuild_marts(warehouse)

    written_dfs = {
        call.args[0].spec: call.args[1] for call in overwrite_spy.call_args_list
    }
    assert get_shuffle_partition_counts(written_dfs[catalog.EXTREME_DAYS]) == [20]
    ranks = values(warehouse.read(catalog.EXTREME_DAYS), "hottest_rank")
    assert ranks == sorted([1, 2, 3, 4, 5, 8, 9, 10, 11, 12] * 10)
