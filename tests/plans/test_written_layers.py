"""Check that layer jobs write their tables without a sort, which would spill to disk at scale."""

import re

import pytest

from obsflow.plans import queries
from tests.support.plans import get_executed_plans
from tests.support.rows import make_feed_record, march, make_reading


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.layer_reconciliation, "raw/observations"),
        (queries.staging_incremental, "staging/observations"),
        (queries.transform_run, "staging/observations"),
        (queries.daily_incremental, "intermediate/daily_aggregates"),
    ],
)
def test_writes_do_not_sort_by_period(spark, tables, tmp_path, job, table):
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    data = tables(
        raw_observations=[make_reading(march(19))],
        feed_records=[make_feed_record(march(20))],
    )

    job(isolated_session, data.inputs.data_dir)

    plans = get_executed_plans(isolated_session, str(tmp_path))
    write_plans = [
        plan for plan in plans if re.search(f"RelationCommand file:[^,]*{table}", plan)
    ]
    assert write_plans
    assert not any("period ASC" in plan for plan in write_plans)
