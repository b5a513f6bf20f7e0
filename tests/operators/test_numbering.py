from pyspark.sql import functions as F

from obsflow.operators.numbering import with_sequential_ids, with_unique_ids
from tests.support.compare import values


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    row_count = 400_000
    df = spark.range(row_count).withColumn("padding", F.md5(F.col("id").cast("string")))
    numbered_df = with_sequential_ids(df.repartition(7), ["id"], "number", after=2**40)

    assert len(numbered_df.inputFiles()) > 1
    assert (
        numbered_df.filter(F.col("number") == F.col("id") + 2**40 + 1).count()
        == row_count
    )


def test_unique_ids_are_independent_of_row_order_within_partitions(spark):
    def assign_ids(seed):
        df = spark.range(500).repartition(4, "id").sortWithinPartitions(F.rand(seed))
        return values(with_unique_ids(df, ["id"], "number", after=99), "id", "number")

    assigned_ids = {assigned_id for _, assigned_id in assign_ids(1)}
    assert (len(assigned_ids), min(assigned_ids)) == (500, 100)
    assert assign_ids(1) == assign_ids(2)
