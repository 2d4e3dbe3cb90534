"""Physical layout: bucket pruning on keyed lookup tables; range-sorted files, whose min/max statistics let range filters skip the others."""

import tempfile

from pyspark.sql import functions as F

from dimspark.operators.layout import layout_bucketed, layout_sorted


def test_key_lookup_reads_one_bucket(spark):
    root = tempfile.mkdtemp(prefix="dimspark-layout-")
    df = spark.range(0, 5000).select((F.col("id") % 500).alias("session_id"), F.col("id").alias("item"))
    table = layout_bucketed(spark, df, f"{root}/items", "session_id", 16, ["item"])
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        hit = table.filter(F.col("session_id") == 42)
        plan = hit._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 16" in plan
        assert hit.count() == 10
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_sorted_layout_keeps_a_range_in_one_file(spark):
    root = tempfile.mkdtemp(prefix="dimspark-layout-")
    df = spark.range(0, 100_000).select(F.col("id").alias("ts"), (F.col("id") * 7 % 1000).alias("v"))
    layout_sorted(df.repartition(8), f"{root}/events", ["ts"], partitions=8)
    stored = spark.read.parquet(f"{root}/events")
    files_total = stored.select(F.input_file_name()).distinct().count()
    narrow = stored.filter(F.col("ts").between(1000, 2000))
    files_read = narrow.select(F.input_file_name()).distinct().count()
    assert files_total == 8 and files_read == 1 and narrow.count() == 1001
