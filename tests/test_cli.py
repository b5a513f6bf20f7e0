import csv

import pytest

from obsflow.cli import EXIT_JOB_FAILED, EXIT_TESTS_FAILED, main
from obsflow.history.sql import FIRST_RUN
from obsflow.plans.sql import CITY_STATS
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import RUN_TIMES
from tests.support.rows import (
    make_response_body,
    city,
    make_feed_record,
    make_df,
    march,
    make_response,
)


@pytest.fixture
def obsflow(warehouse, capsys):
    """Run a CLI command against the test warehouse, check its exit code and return its stdout."""

    def run(command, *args, exit_code=0):
        assert (
            main([command, "--warehouse", warehouse.root.path, *map(str, args)])
            == exit_code
        )
        return capsys.readouterr().out

    return run


def test_individual_steps_produce_same_history_as_full_run(
    spark, obsflow, odd, tmp_path
):
    assert "rows loaded" in obsflow(
        "ingest", "--input", odd.inputs.data_dir, "--source", "api"
    )
    obsflow("transform")
    obsflow("snapshot", "--at", RUN_TIMES[-1])
    assert "FAIL" in obsflow("test", exit_code=EXIT_TESTS_FAILED)

    obsflow("as-of", "--output", tmp_path / "now")
    assert_same_rows(spark.read.parquet(str(tmp_path / "now")), odd.sql(FIRST_RUN))


def test_run_on_valid_input_passes_and_is_queryable(obsflow, tables, tmp_path):
    data = tables(
        cities=[city()],
        api_responses=[make_response(make_response_body(march(20), [1.0, 2.5]))],
    )

    assert "2 rows loaded, 0 data tests failed" in obsflow(
        "run", "--input", data.inputs.data_dir
    )
    assert obsflow("run", "--input", data.inputs.data_dir) == ""
    assert obsflow("test") == "PASS: 36 of 36 passed\n"
    assert obsflow("repair") == "0 city days mended\n"
    assert "marts_city_stats: version 1" in obsflow("status")

    statement = "SELECT city_name, avg_temp_celsius FROM marts_city_stats"
    obsflow("sql", statement, "--output", tmp_path / "export", "--format", "csv")
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    rows = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert rows == [{"city_name": "Alba", "avg_temp_celsius": "1.75"}]


def test_run_loads_feed_into_marts_and_records_row_count(obsflow, tables):
    data = tables(feed_records=[make_feed_record(march(20), 12.25)])

    assert "1 rows loaded" in obsflow("run", "--input", data.inputs.data_dir)
    assert "12.25" in obsflow("sql", "SELECT avg_temp_celsius FROM marts_city_stats")
    assert "|feed  |1 " in obsflow(
        "sql", "SELECT source, rows_fetched FROM monitoring_receipts"
    )


def test_stream_processes_available_data_and_stops(spark, obsflow, tmp_path):
    feed_df = make_df(spark, "feed_records", [make_feed_record(march(20), 12.25)])
    feed_df.write.parquet(str(tmp_path / "feed_records.parquet"))

    obsflow("stream", "current_conditions", "--input", tmp_path)
    assert "12.25" in obsflow("sql", "SELECT * FROM live_current_conditions")


def test_query_runs_without_warehouse(spark, odd, tmp_path):
    output = str(tmp_path / "stats")
    assert (
        main(
            ["query", "city_stats", "--input", odd.inputs.data_dir, "--output", output]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(output), odd.sql(CITY_STATS))


def test_missing_table_fails_job_with_message(obsflow, caplog):
    obsflow("transform", exit_code=EXIT_JOB_FAILED)
    assert "no table has been written" in caplog.text


def test_missing_input_fails_job_with_message(obsflow, caplog, tmp_path):
    obsflow("ingest", "--input", tmp_path, exit_code=EXIT_JOB_FAILED)
    assert "api_responses.parquet" in caplog.text


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "hourly_gaps\n      The outages in each city's" in capsys.readouterr().out
