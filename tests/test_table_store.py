"""Copy-on-write publishing: every version is complete and current."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from goldleaf.sources.catalog import TableStore


def test_replace_plain_table_moves_location(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write(spark.range(10), "plain_t")
    first = store.current_location("plain_t")
    store.replace(store.read("plain_t").filter("id < 4"), "plain_t")
    assert store.current_location("plain_t") != first
    assert sorted(r.id for r in store.read("plain_t").collect()) == [0, 1, 2, 3]


def test_replace_partitioned_table_has_no_stale_partitions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.range(30).withColumn("p", F.col("id") % 3)
    store.write(df, "part_t", partition_by=["p"])
    store.replace(store.read("part_t").filter("p = 1"), "part_t", partition_by=["p"])
    out = store.read("part_t")
    assert out.count() == 10 and {r.p for r in out.collect()} == {1}


def test_partitioned_table_survives_a_failure_between_catalog_steps(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.range(30).withColumn("p", F.col("id") % 3)
    store.write(df, "broken_t", partition_by=["p"])
    # The old version has stepped aside; the new one never arrived.
    spark.sql("ALTER TABLE broken_t RENAME TO broken_t__previous")
    assert store.exists("broken_t") and store.read("broken_t").count() == 30
    store.replace(store.read("broken_t").filter("p = 1"), "broken_t", partition_by=["p"])
    assert store.read("broken_t").count() == 10
    assert not spark.catalog.tableExists("broken_t__previous")


def test_layout_change_reregisters(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write(spark.range(20), "layout_t")
    store.write(spark.range(20), "layout_t", bucket_by=["id"], buckets=4, sort_by=["id"])
    cols = {c.name: c.isBucket for c in spark.catalog.listColumns("layout_t")}
    assert cols == {"id": True} and store.read("layout_t").count() == 20


def test_create_keeps_existing_and_insert_coerces(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.create("typed_t", "a long, b decimal(4,1)") is True
    assert store.create("typed_t", "a long, b decimal(4,1)") is False
    store.insert(spark.createDataFrame([("7", "12.34"), ("x", "123456")], "a string, b string"), "typed_t")
    rows = sorted(store.read("typed_t").collect(), key=lambda r: (r.a is None, r.a))
    assert [(r.a, None if r.b is None else float(r.b)) for r in rows] == [(7, 12.3), (None, None)]


def test_drop_then_append_recreates(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write(spark.range(5), "reset_t")
    old_location = store.current_location("reset_t")
    store.drop("reset_t")
    store.drop("reset_t")
    assert not store.exists("reset_t")
    assert spark.read.parquet(old_location).count() == 5
    store.write(spark.range(3), "reset_t", mode="append")
    store.write(spark.range(2), "reset_t", mode="append")
    assert store.read("reset_t").count() == 5
