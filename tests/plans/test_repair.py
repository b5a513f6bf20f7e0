from datetime import date

from obsflow.plans.models import daily_from_raw, staging_model
from obsflow.plans.repair import reconcile_layers
from tests.support.compare import values
from tests.support.rows import make_df, march, make_reading


def test_reconciliation_reports_first_lagging_layer_per_date(spark):
    def make_raw_df(*readings):
        return make_df(spark, "raw_observations", readings)

    in_sync, unstaged, revised, invalidated, unaggregated = (
        make_reading(march(day)) for day in range(1, 6)
    )
    updates = revised | {"temperature_celsius": 21.0}, invalidated | {
        "temperature_celsius": None
    }

    reconciliation_df = reconcile_layers(
        make_raw_df(in_sync, unstaged, *updates, unaggregated),
        staging_model(make_raw_df(in_sync, revised, invalidated, unaggregated)),
        daily_from_raw(make_raw_df(in_sync, revised, invalidated)),
    )

    count_columns = ("valid_readings", "staged_readings", "summarised_readings")
    assert values(
        reconciliation_df, "observation_date", *count_columns, "lagging_layer"
    ) == [
        (date(2024, 3, 1), 1, 1, 1, None),
        (date(2024, 3, 2), 1, 0, 0, "staging"),
        (date(2024, 3, 3), 1, 1, 1, "staging"),
        (date(2024, 3, 4), 0, 1, 1, "staging"),
        (date(2024, 3, 5), 1, 1, 0, "daily"),
    ]
