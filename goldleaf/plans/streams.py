"""Streaming jobs over landed files.

Each job streams one table's files from its folder, runs until it has
caught up with everything landed, and returns the sink as a batch
DataFrame. Sink tables and checkpoints live in the run's folder; running a job again with the same ``root`` resumes after the last
committed batch instead of starting over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import clean_region
from goldleaf.plans.inputs import ORDER_RAW_SCHEMA, RATE_TICK_SCHEMA, cleansed_orders, is_valid_order, table
from goldleaf.plans.medallion import (
    create_monthly,
    in_months,
    last_landing,
    listed_months,
    order_month,
    replace_orders,
)
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import checkpointed, new_run_location, unique_table_name
from goldleaf.streaming import jobs

# An order day takes rows until the landing time is this many days past its end.
LATE_DAYS_ALLOWED = 30
# A change belongs to the landings of its order in this time before it.
CHANGE_FOLLOWS = "INTERVAL '30' DAY"
# An order that waits this long without a further landing is stuck.
STUCK_AFTER = "INTERVAL '24' HOUR"
WAITING = ("NEW", "PENDING")
# Partitions of a table that a stream keeps current order by order.
ORDER_PARTS = 32
ORDER_CHANGE_SCHEMA = "order_id bigint, amount bigint, changed_at timestamp_ntz, change_source string"
# Parity dimension (key, category): even values are low, odd values high.
PARITY_CATEGORIES = "(0L, 'low'), (1L, 'high')"


@dataclass
class StreamRun:
    """A streaming job bound to its sink table and checkpoint folder."""

    spark: SparkSession
    store: TableStore
    table: str
    checkpoint: str

    @classmethod
    def create(cls, spark: SparkSession, job: str, root: str | None = None,
               table_name: str | None = None) -> StreamRun:
        """Bind ``job`` to ``root`` (a fresh run folder when omitted). The
        checkpoint and, unless given, the sink table's name derive from the
        folder, so calling the job again with the same arguments resumes the
        same stream."""
        location = root or new_run_location(spark, job)
        suffix = hashlib.sha1(location.encode()).hexdigest()[:10]
        return cls(spark, TableStore(spark, location), table_name or f"{job}_{suffix}", f"{location}/_checkpoints/{job}")

    def result(self) -> DataFrame:
        """The sink table as a batch DataFrame."""
        return self.spark.table(self.table)


def _landed(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of the folder ``base`` as a stream. Like the batch reader,
    it takes a table stored as one file or as a folder of files; Spark streams
    a single file only if the path is a pattern."""
    return jobs.file_stream(spark, f"{base.rstrip('/')}/{name}[.]parquet", schema)


def _rate_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The rate ticks read as a stream of (timestamp, value)."""
    return _landed(spark, base, "rate_tick", RATE_TICK_SCHEMA)


def _order_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed order files read as a stream with the declared bronze schema."""
    return _landed(spark, base, "order_raw", ORDER_RAW_SCHEMA)


def _sink_run(spark: SparkSession, stream: DataFrame, job: str, root: str | None,
              table_name: str | None = None) -> DataFrame:
    """Run ``stream`` into a checkpointed table until caught up; return the table.

    The table is in the catalog from the first batch on, so it can be queried
    by name while the stream runs, and unlike the memory sink its rows stay on
    shared storage instead of accumulating in driver memory.
    """
    run = StreamRun.create(spark, job, root, table_name)
    jobs.to_table(stream, run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result()


def rate_stream_capture(spark: SparkSession, base: str, root: str | None = None,
                        name: str | None = None) -> DataFrame:
    """Capture the stream into table ``name``, queryable while it runs; the
    result is read after the stream has caught up and stopped."""
    return _sink_run(spark, _rate_ticks(spark, base), "rate_capture", root, name)


def rate_stream_transform(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stateless derived column ``value_x10`` on every row."""
    derived = jobs.derive(_rate_ticks(spark, base), value_x10=F.col("value") * F.lit(10))
    return _sink_run(spark, derived.select("value", "value_x10"), "rate_transform", root)


def rate_stream_running_count(spark: SparkSession, base: str) -> DataFrame:
    """Global running count, re-emitted in full after every batch. The result
    is a single row, so the in-memory sink is the right size for it."""
    name = unique_table_name("rate_running_count")
    counts = jobs.running_count(_rate_ticks(spark, base))
    jobs.run_until_caught_up(jobs.to_memory(counts, name, mode="complete"))
    return spark.table(name)


def rate_stream_table_sink(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Checkpointed append of the stream into a table."""
    run = StreamRun.create(spark, "rate_table_sink", root)
    jobs.to_table(_rate_ticks(spark, base), run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result()


def rate_stream_static_join(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each tick with the category of its value's parity."""
    # A fixed two-row dimension: broadcasting it is always safe.
    dim = F.broadcast(spark.sql(f"SELECT * FROM VALUES {PARITY_CATEGORIES} AS t(key, category)"))
    ticks = _rate_ticks(spark, base)
    joined = jobs.enrich_static(ticks, dim, F.pmod(ticks["value"], F.lit(2)) == dim["key"],
                                ["timestamp", "value", "key", "category"])
    return _sink_run(spark, joined, "rate_static_join", root)


def order_stream_bronze_append(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Landed order files appended unchanged to the bronze table."""
    run = StreamRun.create(spark, "order_stream_bronze", root)
    jobs.to_table(_order_files(spark, base), run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result()


def order_stream_region_count(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running row count per cleaned region; each batch publishes the full
    counts, and the aggregation state survives restarts."""
    run = StreamRun.create(spark, "order_stream_region_count", root)
    orders = _order_files(spark, base).withColumn("region_clean", clean_region("region"))
    counts = jobs.running_count(orders, ["region_clean"], name="row_count")
    jobs.to_replaced_table(counts, run.store, run.table, run.checkpoint)()
    return run.result()


def order_stream_customer_enrich(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streamed orders joined to the current customers, read once as a batch."""
    run = StreamRun.create(spark, "order_stream_enrich", root)
    orders = _order_files(spark, base)
    current = table(spark, base, "customer_dim").filter(F.col("current_flag")).select(
        F.col("cust_id"), "name", "location")
    joined = jobs.enrich_static(orders, current, orders["customer_id"] == current["cust_id"],
                                ["order_id", "customer_id", "ingest_ts", "name", "location"])
    jobs.to_table(joined, run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result()


def order_stream_silver_cleanse(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streamed orders cleansed per row; valid rows appended to silver."""
    run = StreamRun.create(spark, "order_stream_silver", root)
    silver = cleansed_orders(_order_files(spark, base)).filter(is_valid_order()).select(
        "order_id", "customer_id", "order_date_clean", "amount_clean", "status_clean", "region_clean", "ingest_ts")
    jobs.to_table(silver, run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result()


def order_stream_late_window(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Orders per order day, split into counted, counted though late, and
    dropped because the day had closed when they landed.

    A row is judged by the watermark of its own landing time, not by that of the
    batch it arrives in, so neither arrival order nor restarts change the
    counts. The sink table keeps every dated row with its outcome."""
    run = StreamRun.create(spark, "order_stream_late_window", root)
    day_end = F.date_add("order_date_clean", 1).cast("timestamp_ntz")
    closing = F.date_add("order_date_clean", 1 + LATE_DAYS_ALLOWED).cast("timestamp_ntz")
    outcome = (F.when(F.col("ingest_ts") >= closing, "dropped").when(F.col("ingest_ts") >= day_end, "late")
                .otherwise("on_time"))
    judged = (cleansed_orders(_order_files(spark, base)).filter(F.col("order_date_clean").isNotNull())
              .select("order_id", "order_date_clean", "ingest_ts", outcome.alias("outcome")))
    jobs.to_table(judged, run.table, run.checkpoint, path=run.store.location(run.table))()
    return run.result().groupBy("order_date_clean").agg(
        F.count_if(F.col("outcome") != "dropped").alias("counted_rows"),
        F.count_if(F.col("outcome") == "late").alias("late_counted_rows"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped_rows"))


DAILY_REVENUE = "order_date_clean date, region_clean string, revenue double, orders bigint, order_month date"


def order_stream_gold_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Daily revenue per region, current after every batch; an order sent again
    replaces its earlier amount.

    The stream's state holds each order's last landing and the months it has
    been in. A batch replaces its orders in a silver table partitioned by month,
    then sums up the months touched, so its cost does not grow with the history.
    A batch repeated after a failure replaces the same orders by the same rows."""
    run = StreamRun.create(spark, "order_stream_gold_refresh", root)
    silver = f"{run.table}_orders"
    create_monthly(run.store, silver)
    create_monthly(run.store, run.table, DAILY_REVENUE)
    latest = (cleansed_orders(_order_files(spark, base)).groupBy("order_id")
              .agg(last_landing().alias("_last"), F.collect_set(order_month()).alias("_months")))

    def refresh(batch: DataFrame, _epoch: int) -> None:
        changed = checkpointed(batch.select("order_id", "_last.*", "_months").withColumn("order_month", order_month()))
        months = listed_months(changed.select(F.explode("_months")))
        if not months:
            return
        replace_orders(run.store, silver, changed.drop("_months"), months)
        daily = (run.store.read(silver).filter(in_months(months)).groupBy("order_month", "order_date_clean", "region_clean")
                 .agg(F.sum("amount_clean").alias("revenue"), F.count(F.lit(1)).alias("orders")))
        run.store.replace_partitions(daily, run.table, months)

    jobs.run_until_caught_up(latest.writeStream.outputMode("update")
                             .option("checkpointLocation", run.checkpoint).foreachBatch(refresh))
    return run.result().select("order_date_clean", "region_clean", "revenue", "orders")


def _keep_orders_current(run: StreamRun, orders: DataFrame, schema: str, rows: Callable[[DataFrame], DataFrame],
                         before: Callable[[DataFrame], None] = lambda batch: None) -> None:
    """Run ``orders``, an aggregation with one row per order, until caught up. After
    each batch the sink table holds ``rows`` of every order as it stands now:
    only partitions with orders of the batch are rewritten, and a batch repeated
    after a failure puts the same rows in place."""
    if not run.store.exists(run.table):
        run.store.write(run.spark.createDataFrame([], f"{schema}, part string"), run.table, partition_by=["part"])

    def refresh(batch: DataFrame, _epoch: int) -> None:
        changed = checkpointed(batch.withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_PARTS)).cast("string")))
        before(changed)
        parts = [r[0] for r in changed.select("part").distinct().collect()]
        if parts:
            kept = run.store.read(run.table).filter(F.col("part").isin(parts)).join(changed.select("order_id"), "order_id", "left_anti")
            run.store.replace_partitions(kept.unionByName(rows(changed)), run.table, parts)

    jobs.run_until_caught_up(orders.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(refresh))


CHANGE_MATCHES = ("order_id bigint, changed_at timestamp_ntz, change_source string, change_amount bigint, "
                  "ingest_ts timestamp_ntz, amount_clean double")


def order_stream_change_match(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Order changes with the landings they follow within 30 days, while both
    arrive as streams; a change without any has one row.

    The state keeps both sides of every order, so whichever side arrives late
    still finds the other, and a match found later replaces the row without one."""
    run = StreamRun.create(spark, "order_stream_change_match", root)
    landing, change = F.struct("ingest_ts", "amount_clean"), F.struct("changed_at", "change_source", "amount")
    landed = cleansed_orders(_order_files(spark, base)).select("order_id", landing.alias("landing"))
    changed = _landed(spark, base, "order_change", ORDER_CHANGE_SCHEMA).select("order_id", change.alias("change"))
    orders = landed.unionByName(changed, allowMissingColumns=True).groupBy("order_id").agg(
        F.collect_set("landing").alias("landings"), F.collect_set("change").alias("changes"))

    def matches(orders: DataFrame) -> DataFrame:
        each = orders.select("order_id", "part", "landings", F.explode("changes").alias("change"))
        followed = F.filter("landings", lambda x: (F.col("change.changed_at") >= x["ingest_ts"])
                            & (F.col("change.changed_at") <= x["ingest_ts"] + F.expr(CHANGE_FOLLOWS)))
        return each.select("order_id", "part", "change", F.explode_outer(followed).alias("landing")).select(
            "order_id", "change.changed_at", "change.change_source", F.col("change.amount").alias("change_amount"), "landing.*", "part")

    _keep_orders_current(run, orders, CHANGE_MATCHES, matches)
    return run.result().drop("part")


STUCK_ORDERS = "order_id bigint, waiting_since timestamp_ntz, stuck_at timestamp_ntz, resolved_at timestamp_ntz"


def order_stream_stuck_orders(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Orders that stay new or pending for a day without a further landing.

    The sink table holds every waiting landing without one in time; it is an
    alert once the stream's clock, its latest landing time, has passed that day.
    A row that arrives late can withdraw an alert."""
    run = StreamRun.create(spark, "order_stream_stuck_orders", root)
    clock = f"{run.table}_clock"
    waiting = F.upper(F.trim("status")).isin(*WAITING)
    orders = _order_files(spark, base).groupBy("order_id").agg(
        F.collect_set("ingest_ts").alias("landings"), F.collect_set(F.when(waiting, F.col("ingest_ts"))).alias("waits"))

    def waits(orders: DataFrame) -> DataFrame:
        each = orders.select("order_id", "part", "landings", F.explode("waits").alias("waiting_since"))
        later = F.array_min(F.filter("landings", lambda t: t > F.col("waiting_since")))
        each = each.select("order_id", "waiting_since", (F.col("waiting_since") + F.expr(STUCK_AFTER)).alias("stuck_at"), later.alias("resolved_at"), "part")
        return each.filter(F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("stuck_at")))

    def advance(orders: DataFrame) -> None:
        now = orders.select(F.array_max("landings").alias("now"))
        run.store.replace((now.unionByName(run.store.read(clock)) if run.store.exists(clock) else now).agg(F.max("now").alias("now")), clock)

    _keep_orders_current(run, orders, STUCK_ORDERS, waits, before=advance)
    now = run.store.read(clock).first()[0] if run.store.exists(clock) else None
    return run.result().filter(F.col("stuck_at") < F.lit(now)).drop("part")
