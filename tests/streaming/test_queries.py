import pytest

from obsflow.ingestion import sql as ingestion_sql
from obsflow.plans.sql import STAGING_BUILD
from obsflow.streaming import queries, sql
from tests.support.compare import assert_same_readings, records
from tests.support.dataset import parametrize_queries_with_sql


@parametrize_queries_with_sql(queries, sql)
def test_final_tables_match_reference_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


@pytest.mark.parametrize("query", [queries.stream_staging])
def test_streaming_staging_matches_full_build(dataset, query):
    dataset.assert_agree(query, STAGING_BUILD)


@pytest.mark.parametrize("query", [queries.stream_response_ingest])
def test_streaming_response_ingest_matches_batch_load(dataset, query):
    streamed_df = dataset.run(query)
    assert_same_readings(
        streamed_df, dataset.sql(ingestion_sql.RAW_FROM_RESPONSES), stored=[]
    )


@pytest.mark.parametrize("query", [queries.load_counters])
def test_load_counters_count_each_delivery_once(dataset, query):
    counter_rows = records(dataset.run(query))
    sql_by_counter = {
        ("api", "deliveries"): "SELECT DISTINCT response_id FROM api_responses",
        ("api", "failed_deliveries"): ingestion_sql.RESPONSE_QUARANTINE,
        ("api", "rows_fetched"): ingestion_sql.RESPONSE_READINGS,
        ("api", "rows_loaded"): ingestion_sql.API_DELIVERIES,
        ("feed", "deliveries"): "SELECT DISTINCT batch_id FROM feed_records",
        ("feed", "failed_deliveries"): ingestion_sql.FEED_REJECTED_BATCHES,
        ("feed", "rows_fetched"): "SELECT DISTINCT record_id FROM feed_records",
        ("feed", "rows_loaded"): ingestion_sql.FEED_DELIVERIES,
    }
    for (source, counter), statement in sql_by_counter.items():
        total = sum(row[counter] for row in counter_rows if row["source"] == source)
        assert total == len(dataset.sql(statement)), (source, counter)
