"""Settings that keep tasks and the driver small on tables that compress well."""

from pyspark.sql import functions as F

from seatledger.session import prepare


def test_tasks_read_small_parts_of_shuffled_tables(spark):
    assert prepare(spark).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_a_table_that_only_its_files_make_small_is_not_sent_to_every_task(spark, tmp_path):
    prepare(spark)
    spark.range(1_000_000).withColumn("status", F.lit("available")).write.parquet(str(tmp_path / "seats"))
    seats = spark.read.parquet(str(tmp_path / "seats"))
    plan = spark.range(10_000_000).join(seats, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_a_few_hundred_kilobytes_of_files_are_not_sent_to_every_task_unmeasured(spark, tmp_path):
    prepare(spark)
    path = str(tmp_path / "rows")
    spark.range(1_000_000).select((F.rand(1) * 16).cast("long").alias("id")).write.parquet(path)
    plan = spark.range(10_000_000).join(spark.read.parquet(path), "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
