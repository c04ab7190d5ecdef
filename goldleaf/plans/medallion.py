"""Bronze → silver → gold pipelines, updates and merges over named tables.

Each pipeline takes its table names as arguments and writes through a
``TableStore``, so a rerun replaces every table it owns with the same
content instead of appending to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import clean_region, clean_status, parse_ymd_date, standardize
from goldleaf.operators.dedup import first_per_key
from goldleaf.operators.mutate import latest_change, merge_upsert, src, update_where, upsert_totals
from goldleaf.plans.inputs import (
    cleansed_orders,
    is_valid_order,
    line_value,
    order_line,
    order_raw,
    parse_amount,
    table,
    with_silver_columns,
)
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import checkpointed, new_run_location, unique_table_name

# Ledger rules: dollar amounts above 200 get a 10% discount; the dollar rate
# is 1.00; gold is first built from rows landed before 2025-01-01.
DISCOUNT_THRESHOLD = 200
DISCOUNT_FACTOR = 0.9
USD_RATE = 1.00
GOLD_CUTOFF = "2025-01-01"


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_location(spark, job))


def customer_totals(silver: DataFrame) -> DataFrame:
    """Gold: cleansed amount total per customer (NULL customers as one group)."""
    return silver.groupBy("customer_id").agg(F.sum("amount_clean").alias("sum_amount_clean"))


def customer_gold(store: TableStore, raw: DataFrame, bronze: str, silver: str, gold: str) -> DataFrame:
    """Land ``raw`` as bronze, add the cleansed amount and region as silver,
    publish per-customer totals as gold; returns the gold table."""
    store.write(raw, bronze)
    store.write(with_silver_columns(store.read(bronze)), silver)
    store.write(customer_totals(store.read(silver)), gold)
    return store.read(gold)


def customer_gold_medallion(spark: SparkSession, base: str) -> DataFrame:
    """Bronze, silver and per-customer gold totals for the landed orders,
    as three tables of a fresh run folder; returns the gold table."""
    store = _store(spark, "customer_gold_medallion")
    return customer_gold(store, order_raw(spark, base), unique_table_name("bronze_orders"),
                         unique_table_name("silver_orders"), unique_table_name("gold_customer_totals"))


def usd_silver(bronze: DataFrame, rate: float = USD_RATE) -> DataFrame:
    """Silver for the sales ledger: digits-only amount and its dollar value."""
    s = bronze.select("order_id", parse_amount("amount").alias("amount"))
    return s.withColumn("amount_usd", F.col("amount") * F.lit(rate))


def discount(silver: DataFrame, threshold: float = DISCOUNT_THRESHOLD, factor: float = DISCOUNT_FACTOR) -> DataFrame:
    """Next state after ``UPDATE SET amount_usd = amount_usd * factor WHERE amount_usd > threshold``."""
    return update_where(silver, F.col("amount_usd") > F.lit(threshold),
                        {"amount_usd": F.col("amount_usd") * F.lit(factor)})


def merge_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per order: known orders take the new dollar
    amount (``amount`` keeps its old value), new orders are inserted with
    ``amount`` NULL."""
    latest = latest_change(changes, "order_id", "changed_at", "amount")
    return merge_upsert(
        silver, latest, "order_id",
        update={"amount_usd": src("amount").cast("double")},
        insert={"order_id": src("order_id"), "amount_usd": src("amount").cast("double")},
        check_unique=False,
    )


def sales_gold(store: TableStore, raw: DataFrame, changes: DataFrame,
               bronze: str, silver: str, gold: str) -> DataFrame:
    """Land, convert, discount, merge the change feed, publish mean and total."""
    store.write(raw, bronze)
    store.write(usd_silver(store.read(bronze)), silver)
    store.replace(discount(store.read(silver)), silver)
    store.replace(merge_changes(store.read(silver), changes), silver)
    summary = store.read(silver).agg(F.avg("amount_usd").alias("avg_amount"),
                                     F.sum("amount_usd").alias("total_amount"))
    store.write(summary, gold)
    return store.read(gold)


def sales_gold_medallion(spark: SparkSession, base: str) -> DataFrame:
    """The sales ledger pipeline: land, convert to dollars, discount large
    orders, merge the change feed, publish mean and total as a one-row gold table."""
    store = _store(spark, "sales_gold_medallion")
    return sales_gold(store, order_raw(spark, base), table(spark, base, "order_change"),
                      unique_table_name("sales_bronze"), unique_table_name("sales_silver"),
                      unique_table_name("sales_gold"))


def discount_update(spark: SparkSession, base: str) -> DataFrame:
    """Publish the discounted next state of the dollar-amount silver table."""
    store = _store(spark, "discount_update")
    name = unique_table_name("sales_silver")
    store.write(usd_silver(order_raw(spark, base)), name)
    store.replace(discount(store.read(name)), name)
    return store.read(name)


def silver_order_merge(spark: SparkSession, base: str) -> DataFrame:
    """Publish the silver table with the order change feed merged in."""
    store = _store(spark, "silver_order_merge")
    name = unique_table_name("sales_silver")
    store.write(usd_silver(order_raw(spark, base)), name)
    store.replace(merge_changes(store.read(name), table(spark, base, "order_change")), name)
    return store.read(name)


def refresh_gold(store: TableStore, gold: str, new_silver: DataFrame) -> DataFrame:
    """Upsert the per-customer totals of newly landed silver rows into ``gold``
    (totals replaced, not added; customers only in ``gold`` kept)."""
    fresh = customer_totals(new_silver)
    store.replace(upsert_totals(store.read(gold), fresh, "customer_id"), gold)
    return store.read(gold)


def gold_customer_upsert(spark: SparkSession, base: str, cutoff: str = GOLD_CUTOFF) -> DataFrame:
    """Gold built from rows landed before ``cutoff``, then refreshed with the
    totals of rows landed from ``cutoff`` on."""
    store = _store(spark, "gold_customer_upsert")
    silver = with_silver_columns(order_raw(spark, base))
    landed_before = F.col("ingest_ts") < F.lit(cutoff).cast("timestamp_ntz")
    gold = unique_table_name("gold_customer_totals")
    store.write(customer_totals(silver.filter(landed_before)), gold)
    return refresh_gold(store, gold, silver.filter(~landed_before))


def resolve_resends(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per order: the latest landing (ties to the greatest amount, then
    status) with the latest change applied, beside the row count and total that
    a merge over all landings would leave."""
    landed = silver.groupBy("order_id").agg(
        F.max(F.struct("ingest_ts", "amount", "status_clean")).alias("_last"),
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_total"))
    change = latest_change(changes, "order_id", "changed_at", "amount").select(
        "order_id", F.col("amount").cast("double").alias("_new"), F.lit(True).alias("_changed"))
    rows = F.coalesce("_rows", F.lit(1).cast("long"))
    # Both sides hold one row per order, so no key is hot in this join.
    return landed.join(change, "order_id", "full").select(
        "order_id",
        F.col("_last.amount").alias("amount"),
        F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("_last.amount")).alias("amount_usd"),
        F.col("_last.status_clean").alias("status_clean"),
        rows.alias("merge_rows"),
        F.when(F.col("_changed"), F.col("_new") * rows).otherwise(F.col("_total")).alias("merge_total"))


def silver_order_conflict_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Land every order row as silver, then replace the table by one resolved row
    per order, so that orders sent twice no longer count twice."""
    store = _store(spark, "silver_order_conflict_resolution")
    name = unique_table_name("silver_orders")
    store.write(order_raw(spark, base).select("order_id", parse_amount("amount").alias("amount"),
                                              clean_status("status").alias("status_clean"), "ingest_ts"), name)
    store.replace(resolve_resends(store.read(name), table(spark, base, "order_change")), name)
    return store.read(name)


CUBE = ["order_month", "region_clean", "category_clean"]


def sales_cube(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and customers per month, region and category and
    for every subtotal, where 'ALL' stands for all values, NULL included. A line
    delivered twice counts once; an order sent twice counts as last landed.

    Each distinct order or customer of a subtotal is counted at one of the cells
    below it, so subtotals are sums over the cells and not over the orders."""
    latest = orders.groupBy("order_id").agg(F.max(F.struct(
        "ingest_ts", parse_ymd_date("order_date").alias("day"), clean_region("region").alias("region"),
        "customer_id")).alias("_order"))
    # Dealt out by order once, for all steps up to the join.
    sold = lines.repartition("order_id").dropDuplicates().select(
        "order_id", standardize("category", case="lower", trim=True).alias("category_clean"),
        line_value().alias("revenue"), F.col("quantity").cast("long").alias("quantity"))
    # An order counts at its first line of each category, and over all categories at its first line.
    by = Window.partitionBy("order_id").orderBy("category_clean")
    first = F.row_number().over(by) == 1
    new = first | ~F.lag("category_clean").over(by).eqNullSafe(F.col("category_clean"))
    sales = sold.withColumns({"_orders": new.cast("long"), "_first": first.cast("long")}).join(latest, "order_id", "left").select(
        F.trunc("_order.day", "month").alias("order_month"), F.col("_order.region").alias("region_clean"),
        "category_clean", F.col("_order.customer_id").alias("customer_id"), "revenue", "quantity", "_orders", "_first")
    # From here on a customer has one row in a cell, however many orders it has.
    per_customer = sales.groupBy(*CUBE, "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.sum("_orders").alias("_orders"), F.sum("_first").alias("_first"))
    kept = [s for n in range(len(CUBE) + 1) for s in combinations(CUBE, n)]
    per_cell = with_first_rows(per_customer.repartition("customer_id")).groupBy(*CUBE).agg(
        *[F.sum(c).alias(c) for c in ("revenue", "quantity", "_orders", "_first", *map(_customers, kept))])
    whole = {c: F.grouping(c) == 1 for c in CUBE}
    customers = F.coalesce(*[F.when(reduce(and_, [~whole[c] if c in s else whole[c] for c in CUBE]), F.sum(_customers(s)))
                             for s in kept])
    return per_cell.cube(*CUBE).agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.when(whole["category_clean"], F.sum("_first")).otherwise(F.sum("_orders")).alias("orders"),
        customers.alias("customers"), *[whole[c].alias(f"_all_{c}") for c in CUBE],
    ).withColumn("order_month", F.date_format("order_month", "yyyy-MM")).select(
        *[F.when(F.col(f"_all_{c}"), "ALL").otherwise(F.col(c)).alias(c) for c in CUBE],
        "revenue", "quantity", "orders", "customers")


def _customers(kept: Iterable[str]) -> str:
    """Column that counts the customers of subtotals by the columns ``kept``."""
    return "_".join(["_customers", *sorted(kept)])


def with_first_rows(per_customer: DataFrame) -> DataFrame:
    """For every choice of the cube's columns, a column that is 1 at one row of each
    customer and combination of their values, else 0. In sorted order such a row
    differs from the one before; sorting from each column on, round the cube,
    covers all choices."""
    flags = {_customers(CUBE): F.col("customer_id").isNotNull()}
    for i in range(len(CUBE)):
        turned = CUBE[i:] + CUBE[:i]
        by = Window.partitionBy("customer_id").orderBy(*turned)
        new = (F.row_number().over(by) == 1) & F.col("customer_id").isNotNull()
        flags.setdefault(_customers([]), new)
        for n in range(1, len(CUBE)):
            last = turned[n - 1]
            new = new | (F.col("customer_id").isNotNull() & ~F.lag(last).over(by).eqNullSafe(F.col(last)))
            flags[_customers(turned[:n])] = new
    return per_customer.withColumns({name: flag.cast("long") for name, flag in flags.items()})


def sales_cube_gold(spark: SparkSession, base: str) -> DataFrame:
    """Publish the sales cube as a gold table for dashboards."""
    store = _store(spark, "sales_cube_gold")
    name = unique_table_name("gold_sales_cube")
    store.write(sales_cube(order_line(spark, base), order_raw(spark, base)), name)
    return store.read(name)


def bronze_silver_balance(spark: SparkSession, base: str) -> DataFrame:
    """Load valid orders into silver, rejected ones into quarantine with their
    reasons, and account for every landed row per landing day: rejected, a
    repeat of an order already kept, or in silver."""
    store = _store(spark, "bronze_silver_balance")
    silver, quarantine = unique_table_name("silver_orders"), unique_table_name("quarantined_orders")
    amount, day = parse_amount("amount"), parse_ymd_date("order_date")
    judged = order_raw(spark, base).withColumns({
        "amount_clean": amount, "order_date_clean": day,
        "bad_amount": ~F.coalesce(amount > 0, F.lit(False)), "bad_date": day.isNull()})
    bad = F.col("bad_amount") | F.col("bad_date")
    reasons = F.array_compact(F.array(F.when(F.col("bad_amount"), "bad amount"), F.when(F.col("bad_date"), "bad date")))
    store.write(judged.filter(bad).withColumn("reasons", reasons), quarantine)
    valid = judged.filter(~bad).drop("bad_amount", "bad_date")
    store.write(first_per_key(valid, ["order_id", "customer_id", "order_date", "amount"], [F.col("ingest_ts")]), silver)

    landing = F.to_date("ingest_ts").alias("landing_date")
    landed = judged.groupBy(landing).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if("bad_amount").alias("bad_amount_rows"),
        F.count_if("bad_date").alias("bad_date_rows"), F.count_if(bad).alias("rejected_rows"))
    kept = store.read(silver).groupBy(landing).agg(F.count(F.lit(1)).alias("_kept"))
    silver_rows = F.coalesce("_kept", F.lit(0).cast("long"))
    return landed.join(kept, "landing_date", "left").select(
        *landed.columns, (F.col("landed_rows") - F.col("rejected_rows") - silver_rows).alias("repeated_rows"),
        silver_rows.alias("silver_rows"))


#: Silver orders kept one row per order, in one partition per order month.
MONTHLY_ORDERS = ("order_id bigint, ingest_ts timestamp_ntz, amount_clean double, order_date_clean date, "
                  "region_clean string, order_month date")


def create_monthly(store: TableStore, name: str, schema: str = MONTHLY_ORDERS) -> None:
    """An empty table partitioned by ``order_month``, unless it is there already."""
    if not store.exists(name):
        store.write(store.spark.createDataFrame([], schema), name, partition_by=["order_month"])


def last_landing() -> F.Column:
    """Aggregate over an order's cleansed rows: the one landed last, ties to the
    greatest amount, then date, then region."""
    return F.max(F.struct("ingest_ts", "amount_clean", "order_date_clean", "region_clean"))


def order_month() -> F.Column:
    """First day of a valid order's month, NULL for an invalid one."""
    return F.when(is_valid_order(), F.trunc("order_date_clean", "month"))


def in_months(months: list[str]) -> F.Column:
    """Partition filter on ``order_month``."""
    return F.col("order_month").isin([F.lit(m).cast("date") for m in months])


def listed_months(months: DataFrame) -> list[str]:
    """The distinct values of a one-column frame of months: a calendar's worth at most."""
    return sorted(r[0] for r in months.select(F.col(months.columns[0]).cast("string")).distinct().collect() if r[0])


def replace_orders(store: TableStore, name: str, arrived: DataFrame, months: list[str]) -> None:
    """Put ``arrived`` (one row per order) in place of what table ``name`` holds of
    the same orders; without an ``order_month`` an order is withdrawn. ``months``
    names all months these orders were in or are in now; no other is touched."""
    kept = store.read(name).filter(in_months(months)).join(arrived.select("order_id"), "order_id", "left_anti")
    store.replace_partitions(kept.unionByName(arrived.filter("order_month is not null")), name, months)


def backfill_months(store: TableStore, name: str, landed: DataFrame) -> list[str]:
    """Bring monthly silver up to date with ``landed``, rows that landed after all
    it was built from; returns the months rewritten. Rows it already holds
    change nothing, so a second run rewrites no month."""
    latest = checkpointed(cleansed_orders(landed).groupBy("order_id").agg(last_landing().alias("_last"))
                          .select("order_id", "_last.*").withColumn("order_month", order_month()))
    # Silver is searched for the landed orders first, so that only those are compared.
    held = store.read(name).join(latest.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.struct(*latest.columns).alias("_held"))
    changed = checkpointed(latest.join(held, "order_id", "left").filter(~F.struct(*latest.columns).eqNullSafe(F.col("_held"))))
    arrived = changed.select(latest.columns)
    months = listed_months(changed.select("_held.order_month").union(arrived.select("order_month")))
    if months:
        replace_orders(store, name, arrived, months)
    return months


def silver_month_backfill(spark: SparkSession, base: str, cutoff: str = GOLD_CUTOFF) -> DataFrame:
    """Build monthly silver from the orders landed before ``cutoff``, bring it up to
    date with those landed since, and report each month's orders before and after,
    its revenue, and whether it had to be rewritten."""
    store = _store(spark, "silver_month_backfill")
    name = unique_table_name("silver_orders_by_month")
    landed_before = F.col("ingest_ts") < F.lit(cutoff).cast("timestamp_ntz")
    create_monthly(store, name)
    backfill_months(store, name, order_raw(spark, base).filter(landed_before))
    before = checkpointed(store.read(name).groupBy("order_month").agg(F.count(F.lit(1)).alias("_before")))
    months = backfill_months(store, name, order_raw(spark, base).filter(~landed_before))
    after = store.read(name).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("_after"), F.sum("amount_clean").alias("revenue_after"))
    none = F.lit(0).cast("long")
    return before.join(after, "order_month", "full").select(
        "order_month", F.coalesce("_before", none).alias("orders_before"), F.coalesce("_after", none).alias("orders_after"),
        "revenue_after", in_months(months).alias("rewritten"))
