from pyspark.sql import functions as F

from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse
from tests.support.plans import get_executed_plans

SPEC = TableSpec("test", "levels", ("id",), dated_by="day")


def test_multi_partition_write_avoids_sort_that_could_spill(spark, tmp_path):
    session = spark.newSession()
    table = Warehouse(session, str(tmp_path)).open(SPEC)
    day_expr = F.expr("date_add(DATE '2024-01-01', int(id % 140))")

    table.overwrite(session.range(1400, numPartitions=1).withColumn("day", day_expr))

    (write_plan,) = get_executed_plans(session, str(tmp_path))
    assert "Sort" not in write_plan
    assert len(table.periods) == 20
    assert table.read().filter(F.col("day") == day_expr).distinct().count() == 1400
    assert table.read(table.periods[-1:]).count() == 70
