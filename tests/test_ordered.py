"""The range-bucketed window operators equal Spark's plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goldleaf.operators.ordered import (
    BUCKET,
    dense_rank_desc,
    expand_counts,
    group_average,
    prefix_sum,
    previous_value,
    range_buckets,
    rank_desc_within,
)
from tests.compare import diff, same_bag


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        grp = rnd.choice(["a", "b", "c", None, "a", "a"])  # "a" is a hot group
        key = rnd.randint(0, 400)  # many ties
        val = rnd.choice([None, 1.0, 2.5, float(rnd.randint(-50, 50))]) if i % 17 else None
        data.append((grp, key, val))
    return spark.createDataFrame(data, "grp string, k long, v double")


def test_prefix_sum_matches_range_window(rows):
    distinct = rows.groupBy("grp", "k").agg(F.sum("v").alias("v"))
    got = prefix_sum(distinct, ["k"], "v", "cum", partition=["grp"], n=7)
    w = Window.partitionBy("grp").orderBy("k")
    want = distinct.withColumn("cum", F.sum("v").over(w))
    assert same_bag(got.select("grp", "k", "v", "cum").collect(), want.collect()), diff(
        got.select("grp", "k", "v", "cum").collect(), want.collect())


def test_prefix_sum_whole_table(rows):
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = prefix_sum(per_key, ["k"], "n", "cum", n=5).select("k", "n", "cum")
    want = per_key.withColumn("cum", F.sum("n").over(Window.orderBy("k")))
    assert same_bag(got.collect(), want.collect())


def test_previous_value_matches_lag(rows):
    keyed = rows.withColumn("id", F.monotonically_increasing_id()).select("grp", "k", "id", "v")
    got = previous_value(keyed, ["k", "id"], "v", "prev", partition=["grp"], n=6)
    want = keyed.withColumn("prev", F.lag("v").over(Window.partitionBy("grp").orderBy("k", "id")))
    assert same_bag(got.select("grp", "k", "id", "v", "prev").collect(), want.collect())


def test_dense_rank_desc(rows):
    got = dense_rank_desc(rows, "v", "r", n=4).select("grp", "k", "v", "r")
    nonnull = rows.filter(F.col("v").isNotNull())
    want = nonnull.withColumn("r", F.dense_rank().over(Window.orderBy(F.desc("v"))))
    want = want.unionByName(rows.filter(F.col("v").isNull()).withColumn("r", F.lit(None).cast("int")))
    assert same_bag(got.collect(), want.select("grp", "k", "v", "r").collect())


def test_rank_desc_within(rows):
    got = rank_desc_within(rows, "v", "r", ["grp"], n=3).select("grp", "k", "v", "r")
    nonnull = rows.filter(F.col("v").isNotNull())
    want = nonnull.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
    want = want.unionByName(rows.filter(F.col("v").isNull()).withColumn("r", F.lit(None).cast("int")))
    assert same_bag(got.collect(), want.select("grp", "k", "v", "r").collect())


def test_group_average_null_group(rows):
    got = group_average(rows, "v", "m", ["grp"]).select("grp", "k", "v", "m")
    want = rows.withColumn("m", F.avg("v").over(Window.partitionBy("grp")))
    assert same_bag(got.collect(), want.collect())


def test_ranges_place_extreme_and_equal_keys_in_order(spark):
    big = 2 ** 62
    longs = spark.createDataFrame([(k,) for k in [None, -big, -1, 0, big, big + 1, big + 2, big + 2]], "k long")
    doubles = spark.createDataFrame(
        [(k,) for k in [None, float("-inf"), -2.5, -0.0, 0.0, 3.0, float("inf"), float("nan")]], "k double")
    times = spark.sql("SELECT timestamp_ntz'2024-03-31 00:00:00' + make_dt_interval(0, id) AS k FROM range(12)")
    for df in (longs, doubles, times):
        placed = range_buckets(df, "k", 5).orderBy(F.col("k").asc_nulls_first()).collect()
        buckets = [r[BUCKET] for r in placed]
        assert buckets == sorted(buckets) and buckets[0] == 0 and len(set(buckets)) > 1
    zeros = {r[BUCKET] for r in range_buckets(doubles, "k", 5).filter("k = 0").collect()}
    assert len(zeros) == 1


def test_ranges_hold_about_equal_row_counts(spark):
    df = spark.range(0, 200_000, 1, 4).select((F.col("id") * F.col("id")).alias("k"))
    sizes = [r["count"] for r in range_buckets(df, "k", 50).groupBy(BUCKET).count().collect()]
    assert len(sizes) == 50 and max(sizes) < 3 * 200_000 / 50


def test_text_keys_are_refused(spark):
    with pytest.raises(TypeError, match="leading sort key"):
        range_buckets(spark.createDataFrame([("a",)], "k string"), "k", 3)


def test_expand_counts_small_and_chunked(spark):
    df = spark.createDataFrame([("x", 3), ("y", 0), ("z", 23), ("w", 1)], "key string, c long")
    got = expand_counts(df, "c", "i", chunk=5).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("i").alias("lo"), F.max("i").alias("hi"),
        F.count_distinct("i").alias("d")).collect()
    by = {r.key: (r.n, r.lo, r.hi, r.d) for r in got}
    assert by == {"x": (3, 1, 3, 3), "z": (23, 1, 23, 23), "w": (1, 1, 1, 1)}
