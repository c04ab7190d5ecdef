"""Erased customers and filled gaps, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from goldleaf.plans import corrections
from goldleaf.plans.inputs import ORDER_RAW_SCHEMA, table
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

LANDED = dt.datetime(2024, 3, 10, 12)
LINES = "order_id long, ship_date date"


def landing(order, customer, date=None, region=None, days=0):
    return order, customer, date, "10", "NEW", region, LANDED + dt.timedelta(days=days), "f", None


def test_dates_come_from_the_order_then_from_its_first_trace(spark):
    raw = spark.createDataFrame([
        landing(1, 1, "2024-3-5"), landing(1, 1, " 2024-03-01\t"), landing(1, 1, "2024-02-30"),
        landing(2, 1, None), landing(2, 1, "soon", days=-1), landing(3, 1, None), landing(4, 1, None)], ORDER_RAW_SCHEMA)
    lines = spark.createDataFrame([(3, dt.date(2024, 3, 4)), (3, None), (4, dt.date(2024, 4, 1)), (9, dt.date(2020, 1, 1))], LINES)
    out = corrections.impute_orders(raw, lines).select("order_id", F.dayofmonth("order_date_filled"), "date_source").collect()
    assert sorted(map(tuple, out)) == [(1, 1, "given"), (1, 1, "order"), (1, 5, "given"), (2, 9, "estimate"), (2, 9, "estimate"),
                                       (3, 4, "estimate"), (4, 10, "estimate")]


def test_regions_come_from_most_of_the_customers_orders(spark):
    day = "2024-03-01"
    raw = spark.createDataFrame([
        # East has more rows, west more orders.
        landing(1, 1, day, "East"), landing(1, 1, day, "East"), landing(1, 1, day, "east "), landing(2, 1, day, "west"),
        landing(3, 1, day, "WEST"), landing(4, 1, day, "  "), landing(4, 1, day, None),
        landing(5, 2, day, "south"), landing(6, 2, day, "north"), landing(7, 2, day), landing(8, 3, day), landing(9, None, day),
        landing(10, None, day, "east")], ORDER_RAW_SCHEMA)
    out = corrections.impute_orders(raw, spark.createDataFrame([], LINES)).filter("order_id in (4, 7, 8, 9, 10)")
    assert sorted(map(tuple, out.select("order_id", "region_filled", "region_source").collect())) == [
        (4, "west", "customer"), (4, "west", "customer"), (7, "north", "customer"), (8, None, None), (9, None, None),
        (10, "east", "given")]


def test_nothing_of_an_erased_customer_is_left(spark, odd_dir):
    store = TableStore(spark, new_run_location(spark, "erasure_test"))
    tables = {name: unique_table_name(name) for name in corrections.CUSTOMER_TABLES}
    for name, stored in tables.items():
        store.write(table(spark, odd_dir, name), stored)
    gold = unique_table_name("gold")
    store.write(spark.createDataFrame([(7, 1.0)], "customer_id long, sum_amount_clean double"), gold)
    # Orders that landed under this customer may have landed under others too.
    customer = table(spark, odd_dir, "order_raw").groupBy("customer_id").count().filter("customer_id is not null").orderBy(
        F.desc("count"), "customer_id").first()[0]
    orders = {r[0] for r in table(spark, odd_dir, "order_raw").filter(F.col("customer_id") == customer).select("order_id").collect()}

    first = {r[0]: tuple(r[1:]) for r in corrections.erase_customers(store, tables, gold, [customer]).collect()}
    assert first["order_raw"][1] >= len(orders) > 0
    assert all(before == removed + after for before, removed, after in first.values())
    # Every Parquet file that is left, current or not, is free of the customer's rows.
    root = Path(store.root.removeprefix("file:"))
    for name, stored in tables.items():
        assert len(os.listdir(root / stored)) == 1
        files = spark.read.option("recursiveFileLookup", "true").parquet(str(root / stored))
        theirs = F.col("cust_id") == customer if "cust_id" in files.columns else F.col("order_id").isin(*orders)
        assert files.filter(theirs).isEmpty()
    assert store.read(gold).filter(F.col("customer_id") == customer).isEmpty()

    again = corrections.erase_customers(store, tables, gold, [customer]).collect()
    assert {r.table_name: (r.rows_before, r.rows_removed) for r in again} == {n: (after, 0) for n, (_, _, after) in first.items()}


def test_rows_are_counted_while_they_are_rewritten(spark):
    reads = []

    class WatchedStore(TableStore):
        def read(self, name, where=None):
            reads.append(name)
            return super().read(name, where)

    store = WatchedStore(spark, new_run_location(spark, "erasure_test"))
    tables = {name: unique_table_name(name) for name in corrections.CUSTOMER_TABLES}
    # Order 1 landed under two customers, order 3 under none; rows without a key are nobody's.
    store.write(spark.createDataFrame([landing(1, 7), landing(1, 8), landing(1, 7), landing(2, 8), landing(3, None), landing(None, 7)],
                                      ORDER_RAW_SCHEMA), tables["order_raw"])
    store.write(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c"), (4, None)], "order_id long, item string"), tables["order_line"])
    store.write(spark.createDataFrame([], "order_id long, item string"), tables["order_change"])
    store.write(spark.createDataFrame([(7, "a"), (None, "b"), (8, None), (7, "a")], "cust_id long, name string"), tables["customer_snapshot"])
    store.write(spark.createDataFrame([], "cust_id long"), tables["customer_dim"])
    report = corrections.erase_customers(store, tables, unique_table_name("gold"), [7, 99]).collect()
    assert {r[0]: tuple(r[1:]) for r in report} == {"order_raw": (6, 3, 3), "order_line": (6, 2, 4), "order_change": (0, 0, 0),
                                                    "customer_snapshot": (4, 2, 2), "customer_dim": (0, 0, 0)}
    # Raw orders are also read for whose the orders are and for the totals.
    assert {name: reads.count(stored) for name, stored in tables.items()} == dict.fromkeys(tables, 1) | {"order_raw": 3}
    assert sorted(map(tuple, store.read(tables["order_line"]).collect()), key=str) == [(2, "b"), (2, "b"), (4, None), (None, "c")]


def test_versions_written_by_others_stay(spark):
    root, name = new_run_location(spark, "expiry_test"), unique_table_name("numbers")
    earlier = TableStore(spark, root).write(spark.range(3).toDF("n"), name)
    store = TableStore(spark, root)
    store.write(spark.range(4).toDF("n"), name)
    store.write(spark.range(5).toDF("n"), name)
    assert store.expire(name) == [earlier]
    assert store.read(name).count() == 5
    assert store.expire(name) == [earlier]
