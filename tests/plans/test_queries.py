import pytest
from obsflow.ingestion.sql import RAW_AFTER_RESPONSES
from obsflow.plans import queries, sql
from tests.support.compare import assert_same_readings, values
from tests.support.dataset import parametrize_queries_with_sql


@parametrize_queries_with_sql(queries, sql)
def test_layers_match_reference_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


@pytest.mark.parametrize("query", [queries.staging_incremental])
def test_incremental_staging_matches_reference_sql(dataset, query):
    staged_df = dataset.run(query)
    raw_rows = dataset.sql("FROM raw_observations")
    assert_same_readings(
        staged_df, dataset.sql(sql.STAGING_AFTER_FEED), raw_rows, "observation_id"
    )


def test_mart_results_are_sorted(odd):
    cities = [row.city_name for row in odd.run(queries.city_stats).collect()]
    days = [row[:2] for row in odd.run(queries.extreme_days).collect()]

    assert cities == sorted(cities)
    assert days == sorted(days)


@pytest.mark.parametrize("query", [queries.raw_retention])
def test_retention_preserves_all_readings(dataset, query):
    counts = values(
        dataset.run(query), "raw_rows", "archived_rows", "summarised_readings"
    )
    raw_rows = dataset.sql("FROM raw_observations")

    assert sum(retained + archived for retained, archived, _ in counts) == len(raw_rows)
    assert sum(summarised for *_, summarised in counts) == len(
        dataset.sql(sql.STAGING_BUILD)
    )
