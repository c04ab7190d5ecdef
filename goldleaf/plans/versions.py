"""Stored versions of the silver orders and what changed between them.

A version is stored in buckets by order id, with a digest of each bucket
beside it. Comparing two versions first compares their digests and then reads
only the buckets that differ, so a small change to a large table stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans.inputs import cleansed_orders, is_valid_order, order_raw
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

BUCKETS = 64
#: A silver order's columns besides its id, and the names they have in a comparison.
COMPARED = {"amount_clean": "amount", "order_date_clean": "date", "status_clean": "status"}


def store_version(store: TableStore, orders: DataFrame, name: str, buckets: int = BUCKETS) -> None:
    """Store ``orders`` (one row per order_id) as table ``name``, and its digests
    (bucket, orders, digest) as ``name``_digests. A digest adds up row hashes, so
    the order of rows doesn't matter."""
    columns = ["order_id", *COMPARED]
    placed = orders.select(*columns, F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket"))
    store.write(placed.repartition("bucket"), name, partition_by=["bucket"])
    # A NULL leaves xxhash64 as it was, so each value is hashed with whether it is there.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in COMPARED])
    store.write(store.read(name).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(row.cast("decimal(38,0)")).alias("digest")), f"{name}_digests")


def changed_buckets(store: TableStore, before: str, after: str) -> list[int]:
    """The buckets whose orders differ between two versions."""
    one, two = store.read(f"{before}_digests"), store.read(f"{after}_digests")
    return sorted({r["bucket"] for r in one.exceptAll(two).unionByName(two.exceptAll(one)).select("bucket").collect()})


def version_diff(store: TableStore, before: str, after: str) -> DataFrame:
    """One row per order that was inserted, deleted or updated between two stored
    versions, with both versions' values."""
    changed = F.col("bucket").isin(changed_buckets(store, before, after))
    values = F.struct(*COMPARED)
    side = lambda name, old: store.read(name).filter(changed).select("order_id", F.when(F.lit(old), values).alias("_before"),
                                                                     F.when(F.lit(not old), values).alias("_after"))
    both = side(before, True).unionByName(side(after, False)).groupBy("order_id").agg(
        F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    change = F.when(F.col("_before").isNull(), "inserted").when(F.col("_after").isNull(), "deleted").otherwise("updated")
    return both.filter(~F.col("_before").eqNullSafe(F.col("_after"))).select(
        "order_id", change.alias("change"),
        *[F.col(f"_{when}.{c}").alias(f"{name}_{when}") for c, name in COMPARED.items() for when in ("before", "after")])


def first_and_last_landings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver as each order first landed and as it last did, valid orders only. Of
    rows that landed together the greatest amount counts, then date, then status."""
    moments = cleansed_orders(raw).groupBy("order_id", "ingest_ts").agg(F.max(F.struct(*COMPARED)).alias("_row"))
    ends = moments.groupBy("order_id").agg(F.min(F.struct("ingest_ts", "_row")).alias("_first"), F.max(F.struct("ingest_ts", "_row")).alias("_last"))
    return tuple(ends.select("order_id", f"{end}._row.*").filter(is_valid_order()) for end in ("_first", "_last"))


def silver_version_diff(spark: SparkSession, base: str) -> DataFrame:
    """Store silver as orders first landed and as they last did, and list every
    order that differs between the two versions."""
    store = TableStore(spark, new_run_location(spark, "silver_version_diff"))
    names = unique_table_name("silver_first"), unique_table_name("silver_last")
    for version, name in zip(first_and_last_landings(order_raw(spark, base)), names):
        store_version(store, version, name)
    return version_diff(store, *names)
