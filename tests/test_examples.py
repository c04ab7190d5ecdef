"""Small worked examples: inputs built in the test, expected values by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from goldleaf.functions import normalize_domain, normalize_phone, parse_decimal_amount, threshold_flag, value_tier
from goldleaf.operators.aggregates import above_average, margin, rank_groups, rising_periods
from goldleaf.operators.joins import copartitioned_join, flag_orphans, full_join
from goldleaf.operators.mutate import merge_upsert, scd2, src, update_where
from goldleaf.operators.ordered import (
    dense_rank_desc,
    group_average,
    join_back,
    prefix_sum,
    previous_value,
    rank_desc_within,
)
from goldleaf.operators.udf import apply_column, phone_digits_formatted
from goldleaf.plans.medallion import customer_totals
from goldleaf.plans.inputs import with_silver_columns


def by_key(rows, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in rows}


def test_ledger_update_merge_gold(spark):
    ledger = spark.createDataFrame([(71, 40), (72, 900), (73, 200), (74, None)], "order_id long, amount long")
    silver = ledger.withColumn("amount_usd", F.col("amount") * F.lit(1.00))
    cheaper = update_where(silver, F.col("amount_usd") > 200, {"amount_usd": F.col("amount_usd") * 0.5})
    assert by_key(cheaper.collect(), "order_id", "amount_usd") == {71: (40.0,), 72: (450.0,), 73: (200.0,), 74: (None,)}
    changes = spark.createDataFrame([(73, 10), (80, 60)], "order_id long, amount long")
    merged = merge_upsert(cheaper, changes, "order_id",
                          update={"amount_usd": src("amount")},
                          insert={"order_id": src("order_id"), "amount_usd": src("amount")})
    got = by_key(merged.collect(), "order_id", "amount", "amount_usd")
    assert got == {71: (40, 40.0), 72: (900, 450.0), 73: (200, 10.0), 74: (None, None), 80: (None, 60.0)}
    assert tuple(merged.agg(F.avg("amount_usd"), F.sum("amount_usd")).first()) == (140.0, 560.0)


def test_merge_rejects_ambiguous_source(spark):
    target = spark.createDataFrame([(1, 1.0)], "order_id long, amount_usd double")
    source = spark.createDataFrame([(1, 2.0), (1, 3.0)], "order_id long, amount double")
    with pytest.raises(ValueError):
        merge_upsert(target, source, "order_id", {"amount_usd": src("amount")}, {})


def test_regional_bronze_to_gold(spark):
    bronze = spark.createDataFrame([(7, 31, "12", " North"), (8, 31, "8", "NORTH"), (9, 32, "n/a", "south"), (6, 32, " 5", None)],
                                   "order_id long, customer_id long, amount string, region string")
    silver = with_silver_columns(bronze)
    assert [r.amount_clean for r in silver.orderBy("order_id").collect()] == [None, 12.0, 8.0, None]
    assert {r.region_clean for r in silver.collect()} == {"north", "south", None}
    assert by_key(customer_totals(silver).collect(), "customer_id", "sum_amount_clean") == {31: (20.0,), 32: (None,)}


@pytest.fixture()
def typed(spark):
    rows = [(11, 1, dt.date(2024, 5, 1), Decimal("20.00"), "NEW"),
            (12, 1, dt.date(2024, 5, 1), Decimal("22.00"), "NEW"),
            (13, 2, None, Decimal("21.00"), "SHIPPED"),
            (14, None, dt.date(2024, 6, 29), Decimal("19.00"), "SHIPPED"),
            (15, 3, dt.date(2024, 6, 30), Decimal("-1.00"), "RETURNED"),
            (16, 4, dt.date(2024, 7, 1), None, "PENDING")]
    return spark.createDataFrame(rows, "order_id int, customer_id int, order_date date, "
                                       "amount decimal(10,2), status string")


def test_decimal_amount_parsing(spark):
    df = spark.createDataFrame([(" 12.345 ",), ("-0.125",), (".5",), ("1,234",), ("99999999999",), ("+7",)], "s string")
    got = [r[0] for r in df.select(parse_decimal_amount("s")).collect()]
    assert got == [Decimal("12.35"), Decimal("-0.13"), Decimal("0.50"), None, None, Decimal("7.00")]


@pytest.fixture()
def customers_orders(spark):
    customers = spark.createDataFrame([(20, "Ines", "North"), (21, "Joon", None), (22, "Kemi", "Central")],
                                      "customer_id long, name string, region string")
    orders = spark.createDataFrame([(901, 22, 5), (902, 29, 7), (903, 22, 0), (904, 21, 3)],
                                   "order_id long, customer_id long, amount long")
    return customers, orders


def test_joins(customers_orders):
    customers, orders = customers_orders
    inner = copartitioned_join(orders, customers, "customer_id", 10)
    assert sorted(r.order_id for r in inner.collect()) == [901, 903, 904]
    dim = customers.withColumnRenamed("customer_id", "cid")
    orphans = flag_orphans(orders, dim, "customer_id", "cid", ["name"])
    assert by_key(orphans.collect(), "order_id", "is_orphan") == {901: (False,), 902: (True,), 903: (False,), 904: (False,)}
    full = full_join(orders, dim, "customer_id", "cid", "customer_id").collect()
    assert sorted(r.customer_id for r in full) == [20, 21, 22, 22, 29]


@pytest.fixture()
def category_sales(spark):
    day = lambda n: dt.date(2024, 3, n)
    rows = [(1, day(4), "Books", 1, 10.0), (2, day(4), "Garden", 2, 60.0), (3, day(6), "Books", 4, 30.0),
            (4, day(6), "Garden", 1, 20.0), (5, day(6), "Music", 2, 50.0), (6, day(9), "Books", 1, 20.0)]
    return spark.createDataFrame(rows, "order_id long, order_date date, category string, quantity long, amount double")


def test_category_analyses(spark, category_sales, capsys):
    totals = category_sales.groupBy("category").agg(F.sum("amount").alias("total"), F.sum("quantity").alias("qty"))
    costs = spark.createDataFrame([("Books", Decimal("48.0")), ("Garden", Decimal("100.0"))], "category string, cost_basis decimal(4,1)")
    got = by_key(margin(totals, costs, "category", "total", "cost_basis").collect(), "category", "margin_percent")
    assert got == {"Books": (pytest.approx(25.0),), "Garden": (pytest.approx(-20.0),)}
    ranked = rank_groups(totals, "total", "rank")
    assert by_key(ranked.collect(), "category", "rank", "qty") == {"Garden": (1, 3), "Books": (2, 6), "Music": (3, 2)}
    # The sums are saved once; ranking must not compute them again.
    ranked.explain()
    assert "sum(amount" not in capsys.readouterr().out
    above = above_average(category_sales, "order_date", "amount", "daily", "mean").orderBy("order_date").collect()
    assert [(r.order_date, r.daily) for r in above] == [(dt.date(2024, 3, 4), 70.0), (dt.date(2024, 3, 6), 100.0)]
    assert above[0].mean == pytest.approx(190 / 3)
    rising = rising_periods(category_sales, "category", "order_date", "amount").collect()
    assert [(r.category, r.order_date, r.total, r.prev_total) for r in rising] == [("Books", dt.date(2024, 3, 6), 30.0, 10.0)]


def test_zero_cost_gives_null_margin(spark):
    totals = spark.createDataFrame([("Toys", 10.0)], "category string, total double")
    costs = spark.createDataFrame([("Toys", Decimal("0.0"))], "category string, cost_basis decimal(4,1)")
    assert margin(totals, costs, "category", "total", "cost_basis").first().margin_percent is None


def test_ordered_windows(spark):
    sales = spark.createDataFrame([(1, "a", 4.0), (2, "b", 9.0), (3, "a", 4.0), (4, "a", 1.0), (5, "b", 7.0)],
                                  "order_id long, region string, amount double")
    column = lambda df, name: [r[name] for r in df.orderBy("order_id").collect()]
    running = prefix_sum(sales.groupBy("order_id").agg(F.sum("amount").alias("s")), ["order_id"], "s", "run", n=3)
    assert column(running, "run") == [4, 13, 17, 18, 25]
    assert column(prefix_sum(sales, ["order_id"], "amount", "run", partition=["region"], n=3), "run") == [4, 9, 8, 9, 16]
    assert column(group_average(sales, "amount", "m", ["region"]), "m") == [3, 8, 3, 3, 8]
    assert column(rank_desc_within(sales, "amount", "r", ["region"], n=2), "r") == [1, 1, 1, 3, 2]
    assert column(dense_rank_desc(sales, "amount", "d", n=3), "d") == [3, 1, 3, 4, 2]
    assert column(previous_value(sales, ["order_id"], "amount", "prev", n=3), "prev") == [None, 4, 9, 4, 1]
    by_region = previous_value(sales, ["order_id"], "amount", "prev", partition=["region"], n=3)
    assert column(by_region, "prev") == [None, None, 4, 4, 9]
    assert join_back(sales, sales.groupBy("region").count(), ["region"]).count() == 5


def test_order_line_tiers(spark):
    lines = spark.createDataFrame([(1, "north", 10, 7.5), (2, "north", 4, 100.0), (3, "west", 1, 2500.0), (4, "west", 2, 0.0)],
                                  "order_id int, region string, quantity int, price double")
    total = F.col("quantity") * F.col("price")
    out = lines.select("order_id", value_tier(total).alias("tier"),
                       threshold_flag(F.col("quantity"), 4, "Bulk", "Regular").alias("kind")).collect()
    assert by_key(out, "order_id", "tier", "kind") == {
        1: ("Low", "Bulk"), 2: ("Low", "Bulk"), 3: ("High", "Regular"), 4: ("Low", "Regular")}
    revenue = lines.groupBy("region").agg(F.sum(total).alias("rev"), F.count(F.lit(1)).alias("n")).collect()
    assert by_key(revenue, "region", "rev", "n") == {"north": (475.0, 2), "west": (2500.0, 2)}


def test_phones_and_domains(spark):
    # Phone numbers made up for the test, at the edges of the rule: exactly ten ASCII digits count.
    edges = ["212a555b0147", "12125550147", "212-555-014", "٢١٢-555-0147", "tel 21 25 55 01 47 #", "2125550147 x9", "\t212\n5550147\t"]
    phones = spark.createDataFrame(list(enumerate(edges)), "customer_id long, phone string")
    expected = {i: ("212-555-0147",) for i in (0, 4, 6)}
    builtin = phones.withColumn("clean", normalize_phone("phone")).filter("clean IS NOT NULL")
    assert by_key(builtin.collect(), "customer_id", "clean") == expected
    udf = apply_column(phones, "phone", phone_digits_formatted, "clean").filter("clean IS NOT NULL")
    assert by_key(udf.collect(), "customer_id", "clean") == expected
    hosts = spark.createDataFrame([("lantern",), ("Quarry.COM",), ("mill.com",)], "domain string")
    assert [r[0] for r in hosts.select(normalize_domain("domain")).collect() if r[0] is not None] == ["quarry", "mill"]


def test_scd2_load_repeat_and_change(spark):
    schema = "cust_id long, name string, location string, start_ts timestamp_ntz, end_ts timestamp_ntz, current_flag boolean"
    empty = spark.createDataFrame([], schema)
    people = "cust_id long, name string, location string"
    source = spark.createDataFrame([(5, "Ines", "Porto"), (6, "Joon", "Busan"), (7, "Kemi", "Lagos")], people)
    t1, t2 = "2024-04-01 00:00:00", "2024-09-15 12:00:00"
    first = scd2(empty, source, "cust_id", "location", ["name", "location"], t1).cache()
    assert first.filter("current_flag").count() == 3
    again = scd2(first, source, "cust_id", "location", ["name", "location"], t1).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first.collect()))
    moved = spark.createDataFrame([(7, "Kemi", "Accra")], people)
    literal = scd2(first, moved, "cust_id", "location", ["name", "location"], t2, reopen=False).collect()
    assert (len(literal), sum(r.current_flag for r in literal)) == (3, 2)
    full = scd2(first, moved, "cust_id", "location", ["name", "location"], t2).collect()
    assert (len(full), sum(r.current_flag for r in full)) == (4, 3)
    kemi = sorted((r for r in full if r.cust_id == 7), key=lambda r: r.start_ts)
    assert [(r.location, r.current_flag, r.end_ts) for r in kemi] == [
        ("Lagos", False, dt.datetime(2024, 9, 15, 12)), ("Accra", True, None)]
