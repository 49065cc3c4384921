"""Global numbering equals a plain global row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skewlog.operators.ordering import hash_bucket, number_globally, take_smallest


def test_global_numbering_matches_row_number(spark):
    rng = random.Random(3)
    keys = [None, ""] + [f"{rng.choice('aBz9é')}{i}" for i in range(2000)]
    rows = [(k, rng.choice([1, 1, 2, 1023, 1024, 1025, 5000, 5000, 70000])) for k in keys]
    df = spark.createDataFrame(rows, "value string, n long")
    order = [F.col("n").desc(), F.col("value").asc_nulls_first()]
    got = number_globally(df, order, "pos", ["n"])
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1).withColumn(
        "cum_n", F.sum("n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(got.collect(), key=repr) == sorted(want.select(*got.columns).collect(), key=repr)


def test_equal_counts_with_a_shared_prefix_spread_over_tasks(spark):
    urls = spark.range(200_000).select(F.concat(F.lit("http://a.org/"), "id").alias("value"), F.lit(1).alias("n"))
    spread = urls.repartitionByRange(8, F.desc("n"), "value").groupBy(F.spark_partition_id()).count().collect()
    numbered = number_globally(urls, [F.desc("n"), "value"], "pos")
    assert numbered.agg(F.countDistinct("pos"), F.max("pos")).first() == (200_000, 199_999)
    assert numbered.where("pos = 0").first()["value"] == "http://a.org/0"
    assert len(spread) == 8


def test_take_smallest_paths_agree(spark, monkeypatch):
    df = spark.range(5000).withColumn("h", F.pmod(F.xxhash64("id"), F.lit(1 << 52)))
    small = take_smallest(df, ["h", "id"], 300, [hash_bucket(F.col("h"))], out="pos").collect()
    import skewlog.operators.ordering as ordering

    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 10)
    large = ordering.take_smallest(df, ["h", "id"], 300, [hash_bucket(F.col("h"))], out="pos").collect()
    assert sorted(small, key=repr) == sorted(large, key=repr)
