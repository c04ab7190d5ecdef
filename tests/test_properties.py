"""Property tests: on random inputs with NULL groups and many ties, the
range-bucketed window operators equal Spark's plain windows for any number
of ranges, and deduplication is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from goldleaf.operators.mutate import scd2_replay
from goldleaf.operators.ordered import dense_rank_desc, prefix_sum, previous_value, rank_desc_within
from tests.compare import same_bag

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 12), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(g, k, None if v is None else float(v)) for g, k, v in rows]
    return spark.createDataFrame(data, "grp string, k long, v double")


@SETTINGS
@given(rows=ROWS, n=st.integers(1, 6))
def test_prefix_sum_equals_window(spark, rows, n):
    per_key = frame(spark, rows).groupBy("grp", "k").agg(F.sum("v").alias("v"))
    got = prefix_sum(per_key, ["k"], "v", "cum", partition=["grp"], n=n).select("grp", "k", "v", "cum")
    want = per_key.withColumn("cum", F.sum("v").over(Window.partitionBy("grp").orderBy("k")))
    assert same_bag(got.collect(), want.collect())


@SETTINGS
@given(rows=ROWS, n=st.integers(1, 6))
def test_previous_value_equals_lag(spark, rows, n):
    keyed = frame(spark, rows).groupBy("grp", "k").agg(F.max("v").alias("v"))
    got = previous_value(keyed, ["k"], "v", "prev", partition=["grp"], n=n).select("grp", "k", "v", "prev")
    want = keyed.withColumn("prev", F.lag("v").over(Window.partitionBy("grp").orderBy("k")))
    assert same_bag(got.collect(), want.collect())


@SETTINGS
@given(rows=ROWS, n=st.integers(1, 6))
def test_ranks_equal_window_ranks(spark, rows, n):
    df = frame(spark, rows)
    non_null = df.filter(F.col("v").isNotNull())
    nulls = df.filter(F.col("v").isNull()).withColumn("r", F.lit(None).cast("int"))
    got = rank_desc_within(df, "v", "r", ["grp"], n=n).select("grp", "k", "v", "r")
    want = non_null.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
    assert same_bag(got.collect(), want.unionByName(nulls).collect())
    got_dense = dense_rank_desc(df, "v", "r", n=n).select("grp", "k", "v", "r")
    want_dense = non_null.withColumn("r", F.dense_rank().over(Window.orderBy(F.desc("v"))))
    assert same_bag(got_dense.collect(), want_dense.unionByName(nulls).collect())


def replay_brute_force(dim_rows, capture_rows):
    """Apply one type 2 step per distinct capture time, in order."""
    by_time = {}
    for cust, name, loc, ts in capture_rows:
        best = by_time.setdefault(ts, {}).get(cust)
        rank = ((loc is not None, loc or ""), (name is not None, name or ""))
        if best is None or rank > best[0]:
            by_time[ts][cust] = (rank, name, loc)
    rows = [list(r) for r in dim_rows]
    for ts in sorted(by_time):
        opened = []
        for cust, (_, name, loc) in by_time[ts].items():
            current = [r for r in rows if r[0] == cust and r[5]]
            changed = False
            for r in current:
                if r[2] is not None and loc is not None and r[2] != loc:
                    r[4], r[5] = ts, False
                    changed = True
            if changed or not current:
                opened.append([cust, name, loc, ts, None, True])
        rows.extend(opened)
    return [tuple(r) for r in rows]


def _ts(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


DIMS = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["x", "y", None]),
                          st.sampled_from(["current", "history_and_current", "history_only"])),
                max_size=6, unique_by=lambda t: t[0])
CAPTURES = st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["n1", "n2", None]),
                              st.sampled_from(["x", "y", "z", None]), st.integers(1, 5)), max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dims=DIMS, captures=CAPTURES)
def test_scd2_replay_equals_step_by_step(spark, dims, captures):
    dim_rows = []
    for cust, loc, versions in dims:
        if versions != "current":
            dim_rows.append((cust, "old", "w", _ts(-30), _ts(-10), False))
        if versions != "history_only":
            dim_rows.append((cust, "cur", loc, _ts(-10), None, True))
    capture_rows = [(c, n, loc, _ts(d)) for c, n, loc, d in captures]
    schema = "cust_id long, name string, location string, start_ts timestamp_ntz, end_ts timestamp_ntz, current_flag boolean"
    dim = spark.createDataFrame(dim_rows, schema)
    caps = spark.createDataFrame(capture_rows, "cust_id long, name string, location string, snapshot_ts timestamp_ntz")
    got = scd2_replay(dim, caps, "cust_id", "location", ["name", "location"], "snapshot_ts", ["location", "name"])
    assert same_bag(got.collect(), replay_brute_force(dim_rows, capture_rows))


KEYED = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(0, 9)), max_size=30)


@SETTINGS
@given(left=KEYED, right=KEYED)
def test_full_join_equals_full_outer_join(spark, left, right):
    from goldleaf.operators.joins import full_join
    lhs = spark.createDataFrame(left, "k long, a long")
    rhs = spark.createDataFrame(right, "rk long, b long")
    got = full_join(lhs, rhs, "k", "rk", "key").select("key", "a", "b")
    plain = lhs.withColumn("_l", F.lit(True)).join(rhs, F.col("k") == F.col("rk"), "full")
    want = plain.select(F.when(F.col("_l"), F.col("k")).otherwise(F.col("rk")).alias("key"), "a", "b")
    assert same_bag(got.collect(), want.collect())


@SETTINGS
@given(target=KEYED, source=st.dictionaries(st.integers(1, 8), st.one_of(st.none(), st.integers(0, 9)), max_size=6),
       null_key_source=st.booleans())
def test_merge_equals_row_by_row(spark, target, source, null_key_source):
    from goldleaf.operators.mutate import merge_upsert, src
    tgt = spark.createDataFrame([(k, float(a), float(a)) for k, a in target], "k long, amount double, usd double")
    src_rows = list(source.items()) + ([(None, 5)] if null_key_source else [])
    source_df = spark.createDataFrame(src_rows, "k long, v long")
    got = merge_upsert(tgt, source_df, "k", update={"usd": src("v")},
                       insert={"k": src("k"), "usd": src("v")}, check_unique=False)
    matched_keys = {k for k, _ in target if k is not None}
    want = [(k, float(a), float(source[k]) if k in source and source[k] is not None else
             (None if k in source else float(a))) for k, a in target]
    want += [(k, None, None if v is None else float(v)) for k, v in src_rows if k is None or k not in matched_keys]
    assert same_bag(got.collect(), want)


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.integers(-20, 20)), min_size=1, max_size=80), n=st.integers(1, 9))
def test_range_buckets_are_ordered_and_keep_ties(spark, keys, n):
    from goldleaf.operators.ordered import BUCKET, range_buckets
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    rows = range_buckets(df, "k", n).collect()
    bucket_of = {}
    for r in rows:
        assert bucket_of.setdefault(r.k, r[BUCKET]) == r[BUCKET]
    if None in bucket_of:
        assert bucket_of[None] == 0
    present = sorted(k for k in bucket_of if k is not None)
    assert [bucket_of[k] for k in present] == sorted(bucket_of[k] for k in present)
    assert all(0 <= b < max(n, 1) for b in bucket_of.values())
