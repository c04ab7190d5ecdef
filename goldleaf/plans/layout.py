"""Table layout jobs over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.functions import clean_region, parse_ymd_date
from goldleaf.operators import layout
from goldleaf.plans.inputs import order_raw, with_silver_columns
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

# Customer id used for the point lookups of the layout jobs.
LOOKUP_CUSTOMER = 1000042


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_location(spark, job))


def write_silver_by_region(store: TableStore, raw: DataFrame, name: str) -> DataFrame:
    """Cleansed silver orders with one directory per cleaned region."""
    layout.write_partitioned(store, with_silver_columns(raw), name, ["region_clean"])
    return store.read(name)


def silver_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleansed silver orders with one folder per cleaned region,
    so region filters read only their folder; returns the table."""
    store = _store(spark, "silver_partitioned_write")
    return write_silver_by_region(store, order_raw(spark, base), unique_table_name("silver_orders"))


def region_partition_scan(spark: SparkSession, base: str, region: str = "east") -> DataFrame:
    """Write the region-partitioned silver table, then read one region: the
    filter becomes a partition filter and only that folder is scanned."""
    store = _store(spark, "region_partition_scan")
    name = unique_table_name("silver_orders")
    write_silver_by_region(store, order_raw(spark, base), name)
    return layout.scan_partition(store, name, "region_clean", region)


def silver_hash_distributed_write(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Silver orders written after hash-distributing by cleaned region into
    ``n`` buckets: every region's rows are in one bucket, which several tasks
    write if the region is hot."""
    store = _store(spark, "silver_hash_distributed_write")
    name = unique_table_name("silver_orders")
    rows = order_raw(spark, base).withColumn("region_clean", clean_region("region"))
    layout.write_distributed(store, rows, name, "region_clean", n)
    return store.read(name)


def order_zorder_cluster(spark: SparkSession, base: str, n: int = 16) -> DataFrame:
    """Rewrite the order table as at most ``n`` files with disjoint customer
    id ranges, so a selective customer filter skips most files."""
    store = _store(spark, "order_zorder_cluster")
    name = unique_table_name("orders")
    store.write(order_raw(spark, base), name)
    layout.cluster_zorder(store, name, ["customer_id"], n)
    return store.read(name)


def compact_table(store: TableStore, name: str, n: int = 4) -> DataFrame:
    """Rewrite a table of many small files as at most ``n`` files."""
    layout.compact(store, name, n)
    return store.read(name)


def store_bucketed_orders(store: TableStore, raw: DataFrame, name: str, buckets: int = 32) -> None:
    """Store orders bucketed and sorted by customer id."""
    layout.write_bucketed(store, raw, name, "customer_id", buckets)


def order_bucketed_layout(spark: SparkSession, base: str, buckets: int = 32,
                          customer_id: int = LOOKUP_CUSTOMER) -> DataFrame:
    """Store orders bucketed and sorted by customer, then look one customer up
    reading a single bucket."""
    store = _store(spark, "order_bucketed_layout")
    name = unique_table_name("orders_bucketed")
    store_bucketed_orders(store, order_raw(spark, base), name, buckets)
    return layout.lookup_bucketed(store, name, "customer_id", customer_id)


def region_date_layout(spark: SparkSession, base: str) -> DataFrame:
    """Orders partitioned by cleaned region, sorted by parsed date in files."""
    store = _store(spark, "region_date_layout")
    name = unique_table_name("orders_by_region_date")
    rows = order_raw(spark, base).select(
        "order_id", "customer_id", "amount", clean_region("region").alias("region_clean"),
        parse_ymd_date("order_date").alias("order_date_clean"), "ingest_ts")
    layout.write_partitioned(store, rows, name, ["region_clean"], sort_by=["order_date_clean"])
    return store.read(name).select("order_id", "customer_id", "amount", "region_clean",
                                   "order_date_clean", "ingest_ts")


def file_skipping_report(spark: SparkSession, base: str, value: int = LOOKUP_CUSTOMER) -> DataFrame:
    """Per data file of the region-partitioned order table: rows, customer id
    range and whether a lookup of ``value`` could match."""
    store = _store(spark, "file_skipping_report")
    name = unique_table_name("orders_by_region")
    rows = order_raw(spark, base).withColumn("region_clean", clean_region("region"))
    layout.write_partitioned(store, rows, name, ["region_clean"])
    return layout.skipping_report(store.read(name), "customer_id", value)

