"""Jobs that correct what is already stored: erasing customers, filling gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import clean_region, parse_ymd_date
from goldleaf.plans.inputs import order_line, order_raw, table, with_silver_columns
from goldleaf.plans.medallion import customer_totals
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

#: Customers who asked to be erased.
ERASURE_REQUESTS = (1000042, 2000000001)
#: Tables that hold data of customers. Raw orders come last: they tell whose the
#: order lines and changes are, so a run that breaks off can be repeated.
CUSTOMER_TABLES = ("order_line", "order_change", "customer_snapshot", "customer_dim", "order_raw")


def erase_customers(store: TableStore, tables: dict[str, str], gold: str, customers: Sequence[int]) -> DataFrame:
    """Remove all rows of ``customers`` from the stored tables and rebuild the
    totals in ``gold``; returns each table's rows before, removed and after.

    ``tables`` gives the stored name of each of ``CUSTOMER_TABLES``. An order is a
    customer's if any of its landings names the customer; all its rows go. The
    versions that ``store`` wrote before are deleted, so that no erased row is
    left in their files; ``store.expire`` lists older ones for their owner."""
    named = lambda column: F.coalesce(F.col(column).isin(*customers), F.lit(False))
    # Kept for all three joins. Counting fills it, so that its size is known and few orders need no shuffle of the rows.
    landings = store.read(tables["order_raw"]).filter(named("customer_id")).select("order_id").persist()
    landings.count()
    orders = landings.distinct().withColumn("_theirs", F.lit(True))
    report = []
    for name in CUSTOMER_TABLES:
        rows = store.read(tables[name])
        marked = rows.withColumn("_theirs", named("cust_id")) if "cust_id" in rows.columns else rows.join(orders, "order_id", "left")
        theirs, seen = F.coalesce("_theirs", F.lit(False)), Observation()
        # Rows are counted while they are rewritten, in the last stage, whose tasks count once even if repeated.
        counted = marked.observe(seen, F.count(F.lit(1)).alias("before"), F.count_if(theirs).alias("removed"))
        store.replace(counted.filter(~theirs).select(rows.columns), tables[name])
        before, removed = seen.get["before"], seen.get["removed"]
        report.append((name, before, removed, before - removed))
    landings.unpersist()
    store.replace(customer_totals(with_silver_columns(store.read(tables["order_raw"]))), gold)
    for name in (*tables.values(), gold):
        store.expire(name)
    return store.spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_after long")


def customer_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Store the tables that hold customers' data with the gold totals built from
    them, then erase the customers who asked for it and account for what went."""
    store = TableStore(spark, new_run_location(spark, "customer_erasure"))
    tables = {name: unique_table_name(name) for name in CUSTOMER_TABLES}
    for name, stored in tables.items():
        store.write(table(spark, base, name), stored)
    gold = unique_table_name("gold_customer_totals")
    store.write(customer_totals(with_silver_columns(store.read(tables["order_raw"]))), gold)
    return erase_customers(store, tables, gold, ERASURE_REQUESTS)


def impute_orders(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landed row with its order date and region, filled where missing.

    A missing date is the order's earliest date on other landings (source
    ``order``), else the day it first landed or shipped (``estimate``). A missing
    region is the one most of the customer's orders have (``customer``), ties to
    the first in the alphabet. Filled values are no evidence for others."""
    rows = landed.select("order_id", "customer_id", "ingest_ts", parse_ymd_date("order_date").alias("_date"),
                         F.nullif(clean_region("region"), F.lit("")).alias("_region"))
    evidence = rows.select("order_id", F.col("_date").alias("_known"), F.to_date("ingest_ts").alias("_near"),
                           F.col("_date").isNull().alias("_asked")).unionByName(
        lines.select("order_id", F.lit(None).cast("date").alias("_known"), F.col("ship_date").alias("_near"),
                     F.lit(False).alias("_asked")))
    dates = (evidence.groupBy("order_id").agg(F.min("_known").alias("_known"), F.min("_near").alias("_near"),
                                              F.max("_asked").alias("_asked")).filter("_asked").drop("_asked"))
    votes = (rows.filter("customer_id is not null and _region is not null").groupBy("customer_id", "_region")
             .agg(F.count_distinct("order_id").alias("_orders")))
    usual = votes.groupBy("customer_id").agg(F.min(F.struct(-F.col("_orders"), F.col("_region"))).alias("_first")).select(
        "customer_id", F.col("_first._region").alias("_usual"))

    # Only rows that lack something are shuffled to what may fill them.
    complete = F.col("_date").isNotNull() & F.col("_region").isNotNull()
    given = rows.filter(complete).withColumns({"_known": F.lit(None).cast("date"), "_near": F.lit(None).cast("date"),
                                               "_usual": F.lit(None).cast("string")})
    filled = rows.filter(~complete).join(dates, "order_id", "left").join(usual, "customer_id", "left")
    source = lambda *found: F.coalesce(*[F.when(F.col(c).isNotNull(), name) for c, name in found])
    return given.unionByName(filled).select(
        "order_id", "customer_id", "ingest_ts",
        F.coalesce("_date", "_known", "_near").alias("order_date_filled"),
        source(("_date", "given"), ("_known", "order"), ("_near", "estimate")).alias("date_source"),
        F.coalesce("_region", "_usual").alias("region_filled"),
        source(("_region", "given"), ("_usual", "customer")).alias("region_source"))


def silver_order_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Publish silver orders whose missing dates and regions are filled from other
    evidence, with a mark of where each value came from."""
    store = TableStore(spark, new_run_location(spark, "silver_order_imputation"))
    name = unique_table_name("silver_orders")
    store.write(impute_orders(order_raw(spark, base), order_line(spark, base)), name)
    return store.read(name)
