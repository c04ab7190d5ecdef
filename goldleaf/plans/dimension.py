"""Type 2 histories: the customer dimension and the orders' amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse_amount
from goldleaf.operators.mutate import latest_capture, scd2, scd2_replay
from goldleaf.plans.inputs import order_raw, table
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

# Type 2 step time, and the attributes a new customer version carries.
AS_OF = "2025-07-01 00:00:00"
ATTRIBUTES = ["name", "location"]


def latest_customer_captures(captures: DataFrame) -> DataFrame:
    """Per customer its newest capture; ties to the greatest location, then name."""
    return latest_capture(captures.select("cust_id", "name", "location", "snapshot_ts"),
                          "cust_id", "snapshot_ts", ["location", "name"])


def apply_captures(store: TableStore, dim: str, captures: DataFrame, as_of: str = AS_OF,
                   reopen: bool = True) -> DataFrame:
    """Apply the newest captures to dimension table ``dim`` as one type 2 step
    at ``as_of`` and publish the next state."""
    source = latest_customer_captures(captures)
    nxt = scd2(store.read(dim), source, "cust_id", "location", ATTRIBUTES, as_of, reopen=reopen)
    store.replace(nxt, dim)
    return store.read(dim)


def _seeded(spark: SparkSession, base: str, job: str) -> tuple[TableStore, str]:
    store = TableStore(spark, new_run_location(spark, job))
    name = unique_table_name("customer_dim")
    current = table(spark, base, "customer_dim")
    store.create(name, current.schema, if_exists="keep")
    store.insert(current, name)
    return store, name


def customer_dim_scd2(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Close changed current versions, open their new versions and new customers."""
    store, name = _seeded(spark, base, "customer_dim_scd2")
    return apply_captures(store, name, table(spark, base, "customer_snapshot"), as_of, reopen=True)


def customer_dim_scd2_literal(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Close changed current versions and insert unseen customers only; the
    changed customers' new versions appear on the next run."""
    store, name = _seeded(spark, base, "customer_dim_scd2_literal")
    return apply_captures(store, name, table(spark, base, "customer_snapshot"), as_of, reopen=False)


def replay_captures(store: TableStore, dim: str, captures: DataFrame) -> DataFrame:
    """Rebuild history by applying every capture time in order, in one pass."""
    nxt = scd2_replay(store.read(dim), captures.select("cust_id", "name", "location", "snapshot_ts"),
                      "cust_id", "location", ATTRIBUTES, "snapshot_ts", ["location", "name"])
    store.replace(nxt, dim)
    return store.read(dim)


def customer_dim_replay(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the customer dimension's history from every capture, applying
    one type 2 step per capture time in time order (evaluated in one pass)."""
    store, name = _seeded(spark, base, "customer_dim_replay")
    return replay_captures(store, name, table(spark, base, "customer_snapshot"))


def amount_history(landed: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per amount an order has had and the time it held, from landed rows
    and the change feed. At one moment a change beats a landing, then the greater
    amount holds. NULL is an amount like any other."""
    event = lambda at, rank, amount: [F.col("order_id"), F.col(at).alias("valid_from"), F.struct(
        F.lit(rank).alias("rank"), amount.alias("amount")).alias("_event")]
    events = landed.select(event("ingest_ts", 0, parse_amount("amount"))).unionByName(
        changes.select(event("changed_at", 1, F.col("amount").cast("double"))))
    states = events.groupBy("order_id", "valid_from").agg(F.max("_event").alias("_event")).select(
        "order_id", "valid_from", F.struct("_event.amount").alias("_state"))
    # Repeats are gone by now, and an order has few moments.
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    versions = states.withColumn("_before", F.lag("_state").over(in_time)).filter(
        F.col("_before").isNull() | ~F.col("_state.amount").eqNullSafe(F.col("_before.amount")))
    return versions.select("order_id", F.col("_state.amount").alias("amount"), "valid_from",
                           F.lead("valid_from").over(in_time).alias("valid_to"))


def order_amount_history(spark: SparkSession, base: str) -> DataFrame:
    """Every order's amounts with the time each held, to read amounts as of any moment."""
    return amount_history(order_raw(spark, base), table(spark, base, "order_change"))
