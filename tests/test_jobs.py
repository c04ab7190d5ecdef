"""Properties, plans and file layouts of the order jobs on the odd tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile
import urllib.parse
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldleaf.operators.mutate import scd2
from goldleaf.plans import dimension, layout, medallion, streams
from goldleaf.plans import joins as join_jobs
from goldleaf.plans.inputs import ORDER_RAW_SCHEMA, order_raw
from goldleaf.sources.catalog import TableStore
from goldleaf.streaming import jobs as stream_jobs
from tests.compare import as_bag, same_bag


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(uri: str) -> str:
    path = urllib.parse.unquote(uri)
    return path[len("file:"):] if path.startswith("file:") else path


def read_column(uri: str, column: str) -> list:
    return pq.ParquetFile(local_path(uri)).read(columns=[column]).column(0).to_pylist()


def parquet_files(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(local_path(folder), "**", "*.parquet"), recursive=True))


def test_customer_dim_replay_equals_one_step_per_capture_time(spark, odd_dir):
    got = dimension.customer_dim_replay(spark, odd_dir).collect()
    dim = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/customer_dim.parquet").collect()]
    caps = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/customer_snapshot.parquet").collect()]
    # Brute force: one type 2 step per distinct capture time, in order.
    by_time = defaultdict(dict)
    for c in caps:
        best = by_time[c["snapshot_ts"]].get(c["cust_id"])
        rank = lambda x: ((x["location"] is not None, x["location"] or ""), (x["name"] is not None, x["name"] or ""))
        if best is None or rank(c) > rank(best):
            by_time[c["snapshot_ts"]][c["cust_id"]] = c
    rows = [dict(r) for r in dim]
    for ts in sorted(by_time):
        src = by_time[ts]
        current = defaultdict(list)
        for r in rows:
            if r["current_flag"]:
                current[r["cust_id"]].append(r)
        added = []
        for key, s in src.items():
            if not current.get(key):
                added.append(key)
                continue
            changed = False
            for r in current[key]:
                if r["location"] is not None and s["location"] is not None and r["location"] != s["location"]:
                    r["end_ts"], r["current_flag"] = ts, False
                    changed = True
            if changed:
                added.append(key)
        for key in added:
            s = src[key]
            rows.append({"cust_id": key, "name": s["name"], "location": s["location"], "start_ts": ts,
                         "end_ts": None, "current_flag": True})
    cols = ["cust_id", "name", "location", "start_ts", "end_ts", "current_flag"]
    expected = [tuple(r[c] for c in cols) for r in rows]
    assert as_bag([tuple(r[c] for c in cols) for r in got]) == as_bag(expected)


def test_scd2_idempotent_and_literal_catches_up(spark, odd_dir):
    dim = spark.read.parquet(f"{odd_dir}/customer_dim.parquet")
    src = dimension.latest_customer_captures(spark.read.parquet(f"{odd_dir}/customer_snapshot.parquet"))
    as_of = "2025-07-01 00:00:00"
    once = scd2(dim, src, "cust_id", "location", dimension.ATTRIBUTES, as_of).cache()
    twice = scd2(once, src, "cust_id", "location", dimension.ATTRIBUTES, as_of)
    assert same_bag(twice.collect(), once.collect())
    literal = scd2(dim, src, "cust_id", "location", dimension.ATTRIBUTES, as_of, reopen=False)
    caught_up = scd2(literal, src, "cust_id", "location", dimension.ATTRIBUTES, as_of, reopen=False)
    assert same_bag(caught_up.collect(), once.collect())
    current = Counter(r.cust_id for r in once.collect() if r.current_flag)
    assert max(current.values()) == 1


def test_merge_rerun_changes_nothing(spark, odd_dir):
    merged = medallion.silver_order_merge(spark, odd_dir)
    changes = spark.read.parquet(f"{odd_dir}/order_change.parquet")
    again = medallion.merge_changes(merged, changes)
    assert same_bag(again.collect(), merged.collect())


def test_rerun_overwrites_gold(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    raw = order_raw(spark, odd_dir)
    first = medallion.customer_gold(store, raw, "b_rerun", "s_rerun", "g_rerun").collect()
    second = medallion.customer_gold(store, raw, "b_rerun", "s_rerun", "g_rerun").collect()
    assert same_bag(first, second)
    assert store.read("b_rerun").count() == raw.count()


def test_partition_scan_reads_one_partition(spark, odd_dir):
    df = layout.region_partition_scan(spark, odd_dir)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(region_clean" in plan and "= east)" in plan
    files = set(df.inputFiles())
    assert files and all("region_clean=east/" in f for f in files)


def test_bucketed_lookup_reads_one_bucket(spark, odd_dir):
    df = layout.order_bucketed_layout(spark, odd_dir)
    want = spark.read.parquet(f"{odd_dir}/order_raw.parquet").filter("customer_id = 1000042").count()
    files = df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()
    bucket = {re.search(r"_(\d{5})\.c", r.f).group(1) for r in files}
    assert want and len(bucket) == 1
    # The lookup still works after every other bucket's files became unreadable.
    others = [f for f in df.inputFiles() if f"_{min(bucket)}.c" not in f]
    assert others
    for f in others:
        Path(local_path(f).replace("///", "/")).write_bytes(b"not parquet")
    assert df.count() == want


def test_capture_is_queryable_while_the_stream_runs(spark, sf001_dir):
    from concurrent.futures import ThreadPoolExecutor
    name = "ticks_seen_live"
    with ThreadPoolExecutor(1) as pool:
        run = pool.submit(streams.rate_stream_capture, spark, sf001_dir, None, name)
        seen = False
        while not run.done():
            if spark.streams.active and spark.catalog.tableExists(name):
                seen = spark.table(name).count() >= 0 or seen
        captured = run.result()
    assert seen
    assert captured.count() == spark.table(name).count() == spark.read.parquet(f"{sf001_dir}/rate_tick.parquet").count()


def test_copartitioned_join_reuses_distribution(spark, odd_dir):
    plan = plan_text(join_jobs.order_line_copartitioned_join(spark, odd_dir))
    shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(shuffles) == 2
    assert all("hashpartitioning(order_id" in ln and ", 10)" in ln for ln in shuffles)


def test_zorder_files_hold_disjoint_ranges(spark, odd_dir):
    df = layout.order_zorder_cluster(spark, odd_dir)
    files = list(df.inputFiles())
    assert 1 <= len(files) <= 16
    ranges, null_files = [], 0
    for f in files:
        col = read_column(f, "customer_id")
        vals = [v for v in col if v is not None]
        if len(vals) < len(col):
            null_files += 1
        if vals:
            ranges.append((min(vals), max(vals)))
    assert null_files <= 1
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_partitioned_write_one_region_per_folder(spark, odd_dir):
    df = layout.silver_partitioned_write(spark, odd_dir)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.count_distinct(F.coalesce("region_clean", F.lit("<null>"))).alias("n")).collect()
    assert per_file and all(r.n == 1 for r in per_file)
    assert df.count() == spark.read.parquet(f"{odd_dir}/order_raw.parquet").count()


def test_hash_distributed_write_keeps_region_in_one_task(spark, odd_dir):
    df = layout.silver_hash_distributed_write(spark, odd_dir)
    task_of = df.select(F.regexp_extract(F.col("_metadata.file_path"), r"part-(\d+)", 1).alias("task"),
                        "region_clean").distinct().collect()
    tasks_per_region = Counter(r.region_clean for r in task_of)
    assert all(n == 1 for n in tasks_per_region.values())
    assert len({r.task for r in task_of}) <= 10


def test_region_date_layout_sorted_within_files(spark, odd_dir):
    df = layout.region_date_layout(spark, odd_dir)
    for f in df.inputFiles():
        dates = read_column(f, "order_date_clean")
        present = [d for d in dates if d is not None]
        firsts = dates[: len(dates) - len(present)] if dates and dates[0] is None else []
        assert all(d is None for d in firsts)
        assert present == sorted(present)


def test_file_skipping_report_matches_files(spark, odd_dir):
    rows = layout.file_skipping_report(spark, odd_dir).collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{odd_dir}/order_raw.parquet").count()
    for r in rows:
        col = read_column(r.file_path, "customer_id")
        vals = [v for v in col if v is not None]
        assert r.rows == len(col)
        assert (r.min_value, r.max_value) == ((min(vals), max(vals)) if vals else (None, None))
        assert r.could_match == bool(vals and min(vals) <= 1000042 <= max(vals))


def test_stream_restart_adds_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streams.rate_stream_table_sink(spark, odd_dir, root=root).count()
    second = streams.rate_stream_table_sink(spark, odd_dir, root=root).collect()
    assert first == len(second) == spark.read.parquet(f"{odd_dir}/rate_tick.parquet").count()
    counts = streams.order_stream_region_count(spark, odd_dir, root=root).collect()
    again = streams.order_stream_region_count(spark, odd_dir, root=root).collect()
    assert same_bag(counts, again)


def test_stream_picks_up_only_new_files(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{odd_dir}/order_raw.parquet")
    first_half, second_half = raw.filter("order_id % 2 = 0"), raw.filter("order_id % 2 = 1")
    first_half.write.parquet(f"{landing}/wave=1")
    store = TableStore(spark, root)
    stream = stream_jobs.file_stream(spark, f"{landing}/wave=*", ORDER_RAW_SCHEMA)
    start = stream_jobs.to_table(stream, "bronze_waves", f"{root}/_checkpoint", path=store.location("bronze_waves"))
    start()
    assert spark.table("bronze_waves").count() == first_half.count()
    second_half.write.parquet(f"{landing}/wave=2")
    start()
    start()
    assert same_bag(spark.table("bronze_waves").collect(), raw.collect())


def test_orphan_flag_is_presence_not_name(spark):
    orders = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "order_id long, customer_id long")
    dim = spark.createDataFrame([(10, None, "x")], "cust_id long, name string, location string")
    from goldleaf.operators.joins import flag_orphans
    out = {r.order_id: r.is_orphan for r in flag_orphans(orders, dim, "customer_id", "cust_id",
                                                          ["name", "location"]).collect()}
    assert out == {1: False, 2: True, 3: True}


def test_skew_join_equals_plain_join(spark):
    rows = [(i, 1 if i % 3 else i % 50) for i in range(3000)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long")
    caps = spark.createDataFrame([(c, t) for c in range(50) for t in range(2)] + [(None, 9)],
                                 "cust_id long, snapshot long")
    from goldleaf.operators.joins import hot_keys, skew_join
    ones = orders.filter("customer_id = 1").count()
    assert [tuple(r) for r in hot_keys(orders, "customer_id", 500).collect()] == [(1, -(-ones // 500))]
    got = skew_join(orders, caps, "customer_id", "cust_id", rows_per_salt=500)
    want = orders.join(caps, orders.customer_id == caps.cust_id)
    assert same_bag(got.select("order_id", "customer_id", "cust_id", "snapshot").collect(),
                    want.select("order_id", "customer_id", "cust_id", "snapshot").collect())


@pytest.mark.parametrize("text,expected", [
    ("2024-02-30", None), ("2024-2-3", dt.date(2024, 2, 3)), (" 2024-12-01 ", dt.date(2024, 12, 1)),
    ("12024-01-01", None), ("2024/01/01", None), ("01-02-2024", None), ("", None), ("N/A", None),
])
def test_parse_ymd_date(spark, text, expected):
    from goldleaf.functions import parse_ymd_date
    got = spark.createDataFrame([(text,)], "s string").select(parse_ymd_date("s")).first()[0]
    assert got == expected


def test_stream_count_state_survives_restart(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{odd_dir}/order_raw.parquet")
    raw.filter("order_id % 3 = 0").write.parquet(f"{landing}/wave=1")
    store = TableStore(spark, root)

    def run():
        from goldleaf.functions import clean_region
        stream = stream_jobs.file_stream(spark, f"{landing}/wave=*", ORDER_RAW_SCHEMA)
        counts = stream_jobs.running_count(stream.withColumn("region_clean", clean_region("region")),
                                           ["region_clean"], name="row_count")
        stream_jobs.to_replaced_table(counts, store, "region_counts", f"{root}/_checkpoint")()
        return {r.region_clean: r.row_count for r in store.read("region_counts").collect()}

    first = run()
    raw.filter("order_id % 3 <> 0").write.parquet(f"{landing}/wave=2")
    final = run()
    from goldleaf.functions import clean_region
    expected = {r[0]: r[1] for r in raw.groupBy(clean_region("region")).count().collect()}
    assert final == expected
    assert sum(first.values()) < sum(final.values())


def test_live_rate_source_transform(spark):
    import time as _time
    from goldleaf.streaming import derive, rate_stream, to_memory
    name = f"live_rate_{os.getpid()}"
    stream = derive(rate_stream(spark, rows_per_second=200), value_x10=F.col("value") * 10)
    query = to_memory(stream.select("value", "value_x10"), name).start()
    try:
        deadline = _time.time() + 60
        while _time.time() < deadline and spark.table(name).count() < 50:
            _time.sleep(0.5)
    finally:
        query.stop()
    rows = spark.table(name).collect()
    assert len(rows) >= 50
    assert all(r.value_x10 == 10 * r.value for r in rows)
    assert len({r.value for r in rows}) == len(rows)


def test_every_order_has_one_customer_version(spark, odd_dir):
    from goldleaf.plans.joins import customer_location_at_order

    orders = spark.read.parquet(f"{odd_dir}/order_raw.parquet").count()
    assert customer_location_at_order(spark, odd_dir).count() == orders


def land_orders(spark, folder: str, rows: list[tuple]) -> None:
    """Land (order id, customer, date text, amount text, status, landing time) rows as one more file."""
    df = spark.createDataFrame([(o, c, d, a, s, "East ", dt.datetime.fromisoformat(t), "f", None) for o, c, d, a, s, t in rows],
                               ORDER_RAW_SCHEMA)
    target = Path(folder, f"wave{len(os.listdir(folder))}")
    target.mkdir()
    df.toPandas().astype({"ingest_ts": "datetime64[us]"}).to_parquet(target / "order_raw.parquet", index=False)


def test_late_window_counts_late_rows_and_drops_those_past_the_watermark(spark):
    folder, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_orders(spark, folder, [
        (1, 1, "2024-03-01", "5", "new", "2024-03-01 23:59:59"),   # on time
        (2, 1, "2024-03-01", "5", "new", "2024-03-02 00:00:00"),   # late, the first moment
        (3, 1, "2024-03-01", "5", "new", "2024-03-31 23:59:59"),   # late, the last moment
        (4, 1, "2024-03-01", "5", "new", "2024-04-01 00:00:00"),   # dropped
        (5, 1, "2023-02-30", "5", "new", "2024-04-01 00:00:00"),   # no such day
    ])
    first = streams.order_stream_late_window(spark, f"{folder}/*", root)
    assert [tuple(r) for r in first.collect()] == [(dt.date(2024, 3, 1), 3, 2, 1)]
    land_orders(spark, folder, [(6, 1, "2024-03-01", "5", "new", "2024-03-01 08:00:00"),
                                (7, 1, "2024-01-01", "5", "new", "2024-03-01 08:00:00")])
    for _ in range(2):  # the second run finds nothing new
        got = streams.order_stream_late_window(spark, f"{folder}/*", root).collect()
        assert sorted(map(tuple, got)) == [(dt.date(2024, 1, 1), 0, 0, 1), (dt.date(2024, 3, 1), 4, 2, 1)]


def test_resends_resolve_to_the_latest_landing(spark):
    day = lambda d: dt.datetime(2024, 5, d)
    silver = spark.createDataFrame([
        (1, 10.0, "NEW", day(1)), (1, None, None, day(2)),                        # the later row has no amount
        (2, 7.0, "PAID", day(1)), (2, 9.0, "NEW", day(1)), (2, 9.0, "OPEN", day(1)),  # tied landing and amount
        (3, 4.0, "NEW", day(1)), (3, 4.0, "NEW", day(1)),                         # sent twice, then changed
        (4, 8.0, "NEW", day(1)),                                                  # changed to no amount
    ], "order_id long, amount double, status_clean string, ingest_ts timestamp_ntz")
    changes = spark.createDataFrame([(3, 5.0, day(3)), (3, 6.0, day(4)), (4, None, day(3)), (5, 2.0, day(3))],
                                    "order_id long, amount double, changed_at timestamp_ntz")
    got = sorted(map(tuple, medallion.resolve_resends(silver, changes).collect()))
    assert got == [(1, None, None, None, 2, 10.0), (2, 9.0, 9.0, "OPEN", 3, 25.0), (3, 4.0, 6.0, "NEW", 2, 12.0),
                   (4, 8.0, None, "NEW", 1, None), (5, None, 2.0, None, 1, 2.0)]


def test_type_2_step_opens_one_version_for_a_key_with_two_current_rows(spark):
    day = lambda d: dt.datetime(2024, 5, d)
    dim = spark.createDataFrame([(1, "a", "x", day(1), None, True), (1, "a", "y", day(2), None, True),
                                 (2, "b", "x", day(1), None, True), (3, "c", None, day(1), None, True)],
                                "cust_id long, name string, location string, start_ts timestamp_ntz, "
                                "end_ts timestamp_ntz, current_flag boolean")
    source = spark.createDataFrame([(1, "a", "y"), (2, "b", "x"), (3, "c", "z")], "cust_id long, name string, location string")
    got = scd2(dim, source, "cust_id", "location", dimension.ATTRIBUTES, "2024-06-01").collect()
    june = dt.datetime(2024, 6, 1)
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[3])) == [
        (1, "a", "x", day(1), june, False), (1, "a", "y", day(2), None, True), (1, "a", "y", june, None, True),
        (2, "b", "x", day(1), None, True), (3, "c", None, day(1), None, True)]


def test_backfill_rewrites_only_touched_months(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    orders = lambda *rows: spark.createDataFrame(
        [(o, 1, d, a, None, " East", dt.datetime.fromisoformat(t), "f", None) for o, d, a, t in rows], ORDER_RAW_SCHEMA)
    medallion.create_monthly(store, "monthly_orders")
    first = orders((1, "2024-03-01", "5", "2024-04-01"), (2, "2024-03-09", "6", "2024-04-01"), (3, "2024-05-01", "7", "2024-05-02"),
                   (4, "2024-06-01", "8", "2024-06-02"), (5, "2024-07-01", "1", "2024-07-02"))
    assert medallion.backfill_months(store, "monthly_orders", first) == ["2024-03-01", "2024-05-01", "2024-06-01", "2024-07-01"]
    files = lambda: {Path(local_path(r[0])) for r in store.read("monthly_orders").select(F.input_file_name()).distinct().collect()}
    before = files()
    # Order 1 moves from March to August, 4 is withdrawn and leaves June empty, 9 never was valid.
    later = orders((1, "2024-08-01", "50", "2025-01-01"), (4, "2024-06-01", "-", "2025-01-01"), (9, "nothing", "5", "2025-01-01"))
    assert medallion.backfill_months(store, "monthly_orders", later) == ["2024-03-01", "2024-06-01", "2024-08-01"]
    held = {(r.order_id, r.amount_clean, r.order_month.month) for r in store.read("monthly_orders").collect()}
    assert held == {(1, 50.0, 8), (2, 6.0, 3), (3, 7.0, 5), (5, 1.0, 7)}
    assert {f.parent.name for f in before & files()} == {"order_month=2024-05-01", "order_month=2024-07-01"}
    after = files()
    assert medallion.backfill_months(store, "monthly_orders", later) == [] and files() == after


def test_gold_refresh_replaces_resent_orders_over_restarts(spark):
    folder, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda m: dt.date(2024, m, 1)
    land_orders(spark, folder, [(1, 1, "2024-03-01", "5", None, "2024-03-02"), (2, 1, "2024-03-01", "7", None, "2024-03-02"),
                                (3, 1, "2024-04-01", "9", None, "2024-04-02")])
    gold = lambda: sorted(map(tuple, streams.order_stream_gold_refresh(spark, f"{folder}/*", root).collect()))
    assert gold() == [(day(3), "east", 12.0, 2), (day(4), "east", 9.0, 1)]
    land_orders(spark, folder, [(1, 1, "2024-05-01", "6", None, "2024-03-03"),   # moved and changed
                                (2, 1, "2024-03-01", "99", None, "2024-03-01"),  # landed before what is held
                                (3, 1, "2024-04-01", "bad", None, "2024-04-03")])  # withdrawn
    for _ in range(2):  # the second run finds nothing new
        assert gold() == [(day(3), "east", 7.0, 1), (day(5), "east", 6.0, 1)]


def test_amount_history_versions(spark):
    at = lambda d: dt.datetime(2024, 5, d)
    landed = spark.createDataFrame([(1, "5", at(1)), (1, "5", at(2)), (1, "6", at(3)), (1, "x", at(4)), (1, None, at(5)), (1, "9", at(6)),
                                    (2, None, at(1)), (2, None, at(1))], "order_id long, amount string, ingest_ts timestamp_ntz")
    changes = spark.createDataFrame([(1, 4.0, at(6)), (1, 3.0, at(6)), (3, 2.0, at(1))], "order_id long, amount double, changed_at timestamp_ntz")
    got = {tuple(r) for r in dimension.amount_history(landed, changes).select("order_id", "amount", "valid_from", "valid_to").collect()}
    assert got == {(1, 5.0, at(1), at(3)), (1, 6.0, at(3), at(4)), (1, None, at(4), at(6)), (1, 4.0, at(6), None),
                   (2, None, at(1), None), (3, 2.0, at(1), None)}
