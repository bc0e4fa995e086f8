"""Hot keys: a word holding a third of all rows must not land in one task."""

from pyspark.sql import functions as F

from sentinela.operators import lookup


def test_salted_join_spreads_a_hot_word(spark, monkeypatch):
    n = 30_000
    # Made-up token rows: every third row is the same hot word.
    tokens = spark.range(n).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("w"), (F.col("id") % 997).cast("string"))).alias("word"),
    )
    lexicon = spark.createDataFrame([("hot", 0.5, 0.5)] + [(f"w{i}", 0.1, 0.9) for i in range(997)], "word string, negative double, positive double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        joined = lookup.keyed_join(
            tokens, lexicon.withColumnRenamed("word", "_lw"), "word", "_lw", "left",
            salt_by=[F.col("pos")], broadcast_max_rows=10, salt_buckets=16,
        )
        per_task = joined.where(F.col("word") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
        total = joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert total == n
    hot = n // 3
    assert sum(r["count"] for r in per_task) == hot
    # Spread over many tasks, none holding more than a quarter of the hot rows.
    assert len(per_task) >= 8 and max(r["count"] for r in per_task) < hot / 4
