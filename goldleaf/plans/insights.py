"""What orders tell about customers and products: baskets, prices, activity.

A popular product or a busy customer holds a large share of all rows. Every
job therefore first shrinks its rows to distinct values with counts, and
works through one product's or customer's rows in ranges, never as one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.ordered import prefix_sum, previous_value
from goldleaf.plans.inputs import cleansed_orders, is_valid_order, order_line, order_raw, table
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import checkpointed, new_run_location, unique_table_name

#: Share of all orders, and number of them, that must hold a pair of products.
PAIR_SUPPORT, LEAST_ORDERS = 100_000, 2
#: Longest time between neighbouring orders of one burst, and orders it has at least.
BURST_GAP, BURST_ORDERS = "INTERVAL '6' HOUR", 3
#: Size of a daily customer sketch (log2 of its slots): 0.8 percent standard error.
SKETCH_SIZE = 14
SCORES = 5
#: Names may differ in one of this many characters.
CHARACTERS_PER_SLIP = 5


def product_pairs(lines: DataFrame, share: int = PAIR_SUPPORT, least: int = LEAST_ORDERS) -> DataFrame:
    """Pairs of products that at least ``least`` orders and one in ``share`` orders
    hold together. A pair can't be in more orders than either product, so rarer
    products leave before any pair is made."""
    baskets = checkpointed(lines.select("order_id", "product_id").distinct())
    orders = baskets.select("order_id").distinct().count()
    support = max(least, -(-orders // share))
    held = checkpointed(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= support))
    often = baskets.join(held.select("product_id"), "product_id", "left_semi")
    side = lambda name: often.select("order_id", F.col("product_id").alias(name))
    pairs = (side("product_a").join(side("product_b"), "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= support))
    for x in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Products that share many orders, and how much more often than chance, for
    recommendations and bundles."""
    return product_pairs(order_line(spark, base))


def exact_quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """``n`` values of each ``key`` and their quartiles ``q1`` to ``q3``, interpolated
    between neighbours. A value with its number of copies covers a run of
    positions in its key's order, and the quartiles are looked up among those."""
    counts = checkpointed(df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies")))
    total = counts.groupBy(key).agg(F.sum("_copies").alias("n"))
    placed = prefix_sum(counts, [value], "_copies", "_upto", partition=[key]).join(total, key)
    # Position i * (n - 1) / 4, as a whole number and the quarters beyond it.
    whole = lambda i: F.expr(f"{i} * (n - 1) div 4")
    at = lambda position: F.max(F.when((position < F.col("_upto")) & (position >= F.col("_upto") - F.col("_copies")), F.col(value)))
    found = placed.groupBy(key, "n").agg(*[at(whole(i) + step).alias(f"_{i}_{step}") for i in (1, 2, 3) for step in (0, 1)])

    def between(i: int) -> F.Column:
        low, high, part = F.col(f"_{i}_0"), F.col(f"_{i}_1"), (F.lit(i) * (F.col("n") - 1)) % 4 / 4
        return F.when(part == 0, low).otherwise(low + (high - low) * part).alias(f"q{i}")

    return df.select(key).distinct().join(found.select(key, "n", *map(between, (1, 2, 3))), key, "left")


def product_price_median(spark: SparkSession, base: str) -> DataFrame:
    """Each product's usual price and the range of the middle half, as a base for
    spotting wrong prices."""
    found = exact_quartiles(order_line(spark, base), "product_id", "unit_price")
    return found.select("product_id", F.coalesce("n", F.lit(0)).alias("prices"), F.col("q1").alias("lower_price"),
                        F.col("q2").alias("median_price"), F.col("q3").alias("upper_price"))


def order_bursts(orders: DataFrame, gap: str = BURST_GAP, least: int = BURST_ORDERS) -> DataFrame:
    """Runs of at least ``least`` orders (customer_id, order_id, ingest_ts) of one
    customer with no more than ``gap`` between neighbours. A run may span ranges of
    time: its number is the count of starts up to an order."""
    first = orders.filter("customer_id is not null").groupBy("customer_id", "order_id").agg(F.min("ingest_ts").alias("at"))
    moments = checkpointed(first.groupBy("customer_id", "at").agg(F.count(F.lit(1)).alias("orders")))
    before = previous_value(moments, ["at"], "at", "before", partition=["customer_id"])
    starts = F.col("before").isNull() | (F.col("at") > F.col("before") + F.expr(gap))
    marked = checkpointed(before.select("customer_id", "at", "orders", starts.cast("int").alias("starts")))
    return (prefix_sum(marked, ["at"], "starts", "run", partition=["customer_id"]).groupBy("customer_id", "run")
            .agg(F.min("at").alias("burst_start"), F.max("at").alias("burst_end"), F.sum("orders").alias("orders"))
            .filter(F.col("orders") >= least).drop("run"))


def customer_order_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Orders that one customer places close together in time, to spot resellers,
    faulty clients and fraud."""
    return order_bursts(order_raw(spark, base))


def score(df: DataFrame, value: str, out: str, scores: int = SCORES) -> DataFrame:
    """Add ``out``: 1 to ``scores`` by the share of rows with a lower ``value``."""
    counts = checkpointed(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 1
    lower = prefix_sum(counts, [value], "_n", "_upto").select(
        value, (1 + F.expr(f"({scores} * (_upto - _n)) div {total}")).cast("int").alias(out))
    return df.join(lower, value)


def rfm_segments(raw: DataFrame) -> DataFrame:
    """Every customer's last order date, orders and revenue with their scores.
    An order counts by its last landing, if that is valid and names a customer."""
    last = F.max(F.struct("ingest_ts", "amount_clean", "order_date_clean", "customer_id")).alias("_last")
    orders = (cleansed_orders(raw).groupBy("order_id").agg(last).select("_last.*")
              .filter(is_valid_order() & F.col("customer_id").isNotNull()))
    scored = checkpointed(orders.groupBy("customer_id").agg(
        F.max("order_date_clean").alias("last_order_date"), F.count(F.lit(1)).alias("orders"), F.sum("amount_clean").alias("revenue")))
    for value, out in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        scored = score(scored, value, out)
    return scored.select("customer_id", "last_order_date", "orders", "revenue", "recency_score", "frequency_score", "monetary_score")


def customer_rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Gold table that scores customers by how recently, how often and for how
    much they order."""
    store, name = TableStore(spark, new_run_location(spark, "customer_rfm")), unique_table_name("gold_customer_rfm")
    store.write(rfm_segments(order_raw(spark, base)), name)
    return store.read(name)


def daily_customer_sketches(raw: DataFrame) -> DataFrame:
    """(day, customers): a sketch of the customers with a valid order on each day.
    Sketches of several days merge into one that counts nobody twice."""
    active = cleansed_orders(raw).filter(is_valid_order() & F.col("customer_id").isNotNull())
    return active.groupBy(F.col("order_date_clean").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def customers_between(sketches: DataFrame, first: str, last: str) -> float:
    """Distinct customers active from ``first`` to ``last``, both included, from the daily sketches alone."""
    span = sketches.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(span.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def customer_reach(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct customers of each day and of the spans of days that end with it."""
    ends = sketches.select(F.col("day").alias("_own"), "customers", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("_ago"))
    ends = ends.select(F.date_add("_own", F.col("_ago")).alias("day"), "_ago", "customers")
    merged = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < n, F.col("customers")))).cast("double")
    return (ends.join(sketches.select("day"), "day", "left_semi").groupBy("day")
            .agg(*[merged(n).alias(f"customers_{n}d") for n in spans]))


def customer_reach_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ordering customers per day and over the trailing week and month,
    from stored daily sketches."""
    store, name = TableStore(spark, new_run_location(spark, "customer_reach")), unique_table_name("daily_customers")
    store.write(daily_customer_sketches(order_raw(spark, base)), name)
    return customer_reach(store.read(name))


def name_parts(size: int, length: int, per_slip: int) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of each part of a name of ``length`` characters, and the first and
    last place where slips can have moved that part in a name of ``size``.

    A name of n characters allows n // ``per_slip`` slips and is cut into one more
    part than that, so a part survives."""
    slips, moved = length // per_slip, size - length
    cuts = [i * length // (slips + 1) for i in range(slips + 2)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        yield a, b, max(a - i, a + moved - slips + i, 0), min(a + i, a + moved + slips - i, size - (b - a))


def name_keys(name: str, per_slip: int, seeking: bool) -> Iterator[str]:
    """Keys under which a name meets those that differ in few characters. It is
    found by its parts; a name that is no longer seeks them at the few places
    where slips can have moved them."""
    size = len(name)
    longest = size
    while seeking and longest + 1 - size <= (longest + 1) // per_slip:
        longest += 1
    for length in range(size, longest + 1):
        for i, (a, b, low, high) in enumerate(name_parts(size, length, per_slip)):
            for at in range(low, high + 1) if seeking else (a,):
                yield f"{length} {i} {name[at:at + b - a]}"


def first_shared_part(one: str, two: str, per_slip: int) -> int:
    """Number of the first part of ``two`` that ``one``, which is no longer, finds."""
    return next(i for i, (a, b, low, high) in enumerate(name_parts(len(one), len(two), per_slip))
                if two[a:b] in one[low:high + b - a])


def similar_names(holders: DataFrame, per_slip: int = CHARACTERS_PER_SLIP) -> DataFrame:
    """Pairs of different names of ``holders`` (name, customers; each name once)
    whose edit distance is at most one in ``per_slip`` characters of the longer.

    Names that share several parts meet several times. Only the first of these
    meetings counts, so that the pairs, which may far outnumber the names, need
    no shuffle to list each once."""

    def keys(seeking: bool, side: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [set(name_keys(n, per_slip, seeking)) for n in batch.column(0).to_pylist()]
                own = pa.array([i for i, k in enumerate(found) for _ in k], pa.int32())
                yield pa.record_batch([pa.array([k for keys in found for k in keys], pa.string()), *(c.take(own) for c in batch.columns)],
                                      ["key", side, f"customers_{side}"])

        return holders.select("name", "customers").mapInArrow(run, f"key string, {side} string, customers_{side} long")

    def first_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = zip(*(batch.column(c).to_pylist() for c in ("key", "one", "two")))
            yield batch.filter(pa.array([int(key.split(" ", 2)[1]) == first_shared_part(one, two, per_slip) for key, one, two in met], pa.bool_()))

    # Of two names of one length each seeks the other; the lesser one's search is enough.
    pairs = keys(True, "one").join(keys(False, "two"), "key").filter((F.length("one") < F.length("two")) | (F.col("one") < F.col("two")))
    # Given the most slips allowed, the distance is -1 beyond them and costs less to find.
    close = pairs.withColumn("distance", F.expr(f"levenshtein(one, two, int(length(two) div {per_slip}))")).filter("distance >= 0")
    once, ordered = close.mapInArrow(first_meetings, close.schema), F.col("one") < F.col("two")
    return once.select(
        F.least("one", "two").alias("name_a"), F.greatest("one", "two").alias("name_b"), "distance",
        F.when(ordered, F.col("customers_one")).otherwise(F.col("customers_two")).alias("customers_a"),
        F.when(ordered, F.col("customers_two")).otherwise(F.col("customers_one")).alias("customers_b"))


def customer_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Customer names that are nearly the same, likely misspellings of one
    customer, with the number of customers that bear each."""
    names = table(spark, base, "customer_snapshot").select(F.lower(F.trim("name")).alias("name"), "cust_id").filter("name is not null")
    return similar_names(checkpointed(names.groupBy("name").agg(F.count_distinct("cust_id").alias("customers"))))
