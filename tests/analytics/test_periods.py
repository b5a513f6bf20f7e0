from datetime import date

from obsflow.analytics import queries
from tests.support.compare import values
from tests.support.rows import march, make_reading


def test_local_day_starts_at_solar_midnight(tables):
    def make_boundary_readings(name, longitude, midnight_utc_hour):
        return [
            make_reading(
                march(10, midnight_utc_hour + offset_hours),
                celsius,
                city_name=name,
                longitude=longitude,
            )
            for offset_hours, celsius in ((-1, 1.0), (0, 2.0), (23, 5.0))
        ]

    # Solar midnight is at 14:00 UTC at 150 degrees east, and at 05:00 UTC at 74 degrees west.
    raw = [
        *make_boundary_readings("East", 150.0, 14),
        *make_boundary_readings("West", -74.0, 5),
        *make_boundary_readings("Nowhere", 200.0, 0),
    ]
    daily = tables(raw_observations=raw).run(queries.local_day_aggregates)

    assert values(
        daily, "city_name", "local_date", "hourly_readings", "avg_temp_celsius"
    ) == [
        ("East", date(2024, 3, 10), 1, 1.0),
        ("East", date(2024, 3, 11), 2, 3.5),
        ("West", date(2024, 3, 9), 1, 1.0),
        ("West", date(2024, 3, 10), 2, 3.5),
    ]
