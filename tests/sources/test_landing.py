from obsflow.sources.landing import land_responses, stream_landed_responses
from obsflow.streaming.job import StreamJob
from tests.support.compare import assert_same_rows, records


def test_responses_round_trip_through_landing_directory(
    spark, odd, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    streamed_rows = []
    land_responses(odd.inputs.responses, landing_dir)

    stream_df = stream_landed_responses(spark, landing_dir)
    StreamJob(
        warehouse,
        "copy",
        stream_df,
        lambda batch_df, _: streamed_rows.extend(records(batch_df)),
    ).catch_up()

    assert_same_rows(
        streamed_rows, odd.sql("SELECT *, run_at::DATE AS run_date FROM api_responses")
    )
