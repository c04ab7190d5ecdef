"""Customer and product insights on rows worked out by hand, and against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

from goldleaf.plans import aggregates, insights, medallion
from goldleaf.plans.inputs import ORDER_RAW_SCHEMA, cleansed_orders, is_valid_order, order_raw, table

DAY = dt.datetime(2024, 3, 1)


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_pairs_need_support(spark):
    baskets = {1: [7, 7, 8], 2: [7, 8, 9], 3: [7], 4: [9]}
    lines = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id long, product_id long")
    assert rows(insights.product_pairs(lines)) == {(7, 8, 2, 3, 2, 2 * 4 / 6)}
    assert rows(insights.product_pairs(lines, share=1)) == set()
    assert len(rows(insights.product_pairs(lines, least=1))) == 3
    assert rows(insights.product_pairs(lines.limit(0))) == set()


def test_quartiles_between_and_on_values(spark):
    prices = {1: [4.0, 1.0, 2.0, 3.0], 2: [5.0], 3: [None], 4: [0.0, 0.0, 0.0, 8.0, -8.0]}
    df = spark.createDataFrame([(k, v) for k, vs in prices.items() for v in vs], "k long, v double")
    assert rows(insights.exact_quartiles(df, "k", "v")) == {
        (1, 4, 1.75, 2.5, 3.25), (2, 1, 5.0, 5.0, 5.0), (3, None, None, None, None), (4, 5, 0.0, 0.0, 0.0)}


def test_bursts_join_over_any_time(spark):
    hours = {1: [0, 6, 12, 12], 2: [0, 6, 13], 3: [7 * i / 2 for i in range(400)], None: [0, 1, 2]}
    orders = [(c, 1000 * (c or 0) + i, DAY + dt.timedelta(hours=h)) for c, hs in hours.items() for i, h in enumerate(hs)]
    orders.append((1, 1000, DAY + dt.timedelta(days=9)))  # landed again later: placed when it first landed
    df = spark.createDataFrame(orders, "customer_id long, order_id long, ingest_ts timestamp_ntz")
    assert rows(insights.order_bursts(df)) == {
        (1, DAY, DAY + dt.timedelta(hours=12), 4), (3, DAY, DAY + dt.timedelta(hours=7 * 399 / 2), 400)}


def test_scores_count_the_last_landing(spark):
    def order(o, c, day, amount, hour):
        return o, c, day, amount, "NEW", "east", DAY + dt.timedelta(hours=hour), "f", None

    raw = spark.createDataFrame([
        order(1, 1, "2024-01-01", "10", 0), order(1, 1, "2024-01-01", "10", 0), order(2, 1, "2024-01-05", "5", 1),
        order(3, 2, "2024-02-01", "100", 0), order(3, 2, "2024-02-01", "x", 2), order(4, 2, "2024-01-03", "7", 0),
        order(5, None, "2024-01-03", "7", 0)], ORDER_RAW_SCHEMA)
    assert rows(insights.rfm_segments(raw)) == {
        (1, dt.date(2024, 1, 5), 2, 15.0, 3, 3, 3), (2, dt.date(2024, 1, 3), 1, 7.0, 1, 1, 1)}


def test_reach_is_close_for_any_span(spark, odd_dir):
    active = defaultdict(set)
    for r in cleansed_orders(order_raw(spark, odd_dir)).filter(is_valid_order()).select("order_date_clean", "customer_id").collect():
        if r.customer_id is not None:
            active[r.order_date_clean].add(r.customer_id)
    exact = lambda day, n: len(set().union(*(active.get(day - dt.timedelta(days=i), set()) for i in range(n))))
    found = insights.customer_reach_by_period(spark, odd_dir).collect()
    assert {r.day for r in found} == set(active)
    for r in found:
        for n, value in ((1, r.customers_1d), (7, r.customers_7d), (30, r.customers_30d)):
            assert abs(value - exact(r.day, n)) <= 0.05 * exact(r.day, n)
    sketches = insights.daily_customer_sketches(order_raw(spark, odd_dir))
    assert abs(insights.customers_between(sketches, "2000-01-01", "2100-01-01") - len(set().union(*active.values()))) <= 0.05 * len(set().union(*active.values()))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_against_all_pairs(spark, odd_dir):
    # Names made up for the test: slips at every place, at the edges of the rule.
    name = "zoë van der lindenhof"
    made = [name[:i] + name[i + 1:] for i in range(len(name))] + [name[2:], name + "xyz", name[:9] + "qq" + name[9:], "anna", "annas", "anne", ""]
    names = sorted(set(made) | {name})
    holders = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, customers long")
    want = {(a, b, d, names.index(a), names.index(b)) for a, b in combinations(names, 2)
            if (d := distance(a, b)) * insights.CHARACTERS_PER_SLIP <= max(len(a), len(b))}
    assert rows(insights.similar_names(holders)) == want
    bearers = defaultdict(set)
    for r in table(spark, odd_dir, "customer_snapshot").select("cust_id", "name").collect():
        if r.name is not None:
            bearers[r.name.strip(" ").lower()].add(r.cust_id)
    want = {(a, b, d, len(bearers[a]), len(bearers[b])) for a, b in combinations(sorted(bearers), 2)
            if 5 * abs(len(a) - len(b)) <= max(len(a), len(b)) and (d := distance(a, b)) * 5 <= max(len(a), len(b))}
    assert rows(insights.customer_name_matches(spark, odd_dir)) == want


def test_close_names_are_listed_once_without_a_shuffle_of_pairs(spark, tmp_path):
    # Names made up for the test; these share more than one part with each other.
    borne = [(1, "Maria Garcia"), (1, "Maria Garcia"), (2, " maria garcia "), (3, "maria garcía"), (1, "maria garcias"), (4, None), (5, ""), (6, " ")]
    spark.createDataFrame(borne, "cust_id long, name string").write.parquet(f"{tmp_path}/customer_snapshot.parquet")
    assert sorted(map(tuple, insights.customer_name_matches(spark, str(tmp_path)).collect())) == [
        ("maria garcia", "maria garcias", 1, 2, 1), ("maria garcia", "maria garcía", 1, 2, 1), ("maria garcias", "maria garcía", 2, 1, 1)]
    holders = spark.createDataFrame([("maria garcia", 2), ("maria garcias", 1)], "name string, customers long")
    assert "Aggregate" not in insights.similar_names(holders)._jdf.queryExecution().executedPlan().toString()


def test_rising_days_compare_saved_totals(spark, odd_dir):
    plan = aggregates.category_rising_days(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan and "FileScan" not in plan


def test_cube_counts_each_order_and_customer_once(spark):
    def order(o, c, date, region, hour=0):
        return o, c, date, "10", "NEW", region, DAY + dt.timedelta(hours=hour), "f", None

    # Order 1 was sent again for another region; order 4 never landed.
    raw = spark.createDataFrame([order(1, 7, "2024-01-05", "west"), order(1, 7, "2024-01-05", "East ", 1), order(2, 7, "2024-01-09", "east"),
                                 order(3, None, "2024-02-01", "east")], ORDER_RAW_SCHEMA)
    lines = spark.createDataFrame([(1, 1, "toys", 2, 1.5), (1, 1, "toys", 2, 1.5), (1, 2, "Toys", 1, 4.0), (1, 3, "food", 1, 1.0),
                                   (2, 1, "food", 3, 1.0), (3, 1, "food", None, 1.0), (4, 1, "food", 5, 2.0)],
                                  "order_id long, line_no int, category string, quantity int, unit_price double")
    cube = {tuple(r[:3]): tuple(r[3:]) for r in medallion.sales_cube(lines, raw).collect()}
    assert cube["2024-01", "east", "toys"] == (7.0, 3, 1, 1)
    assert cube["2024-01", "east", "ALL"] == cube["2024-01", "ALL", "ALL"] == (11.0, 7, 2, 1)
    assert cube["2024-02", "ALL", "ALL"] == (None, None, 1, 0)
    assert cube[None, None, "food"] == cube[None, "ALL", "ALL"] == (10.0, 5, 1, 0)
    assert cube["ALL", "ALL", "food"] == (14.0, 9, 4, 1) and cube["ALL", "ALL", "ALL"] == (21.0, 12, 4, 1)
    assert not any(region == "west" for _, region, _ in cube)


def test_cube_subtotals_are_sums_over_cells(spark):
    at = dt.datetime(2024, 5, 1)
    orders = spark.createDataFrame([(1, "2024-05-01", "east", at, 7), (2, "2024-05-02", "east", at, 7), (3, "2024-06-01", "west", at, None)],
                                   "order_id long, order_date string, region string, ingest_ts timestamp_ntz, customer_id long")
    lines = spark.createDataFrame([(1, 1, "a", 1, 2.0), (1, 1, "a", 1, 2.0), (1, 2, "b", 1, 3.0), (2, 1, "a", 2, 2.0), (3, 1, None, 1, 1.0)],
                                  "order_id long, line_no long, category string, quantity int, unit_price double")
    cube = medallion.sales_cube(lines, orders)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.collect()}
    assert got["ALL", "ALL", "ALL"] == (10.0, 5, 3, 1)
    assert got["ALL", "east", "a"] == (6.0, 3, 2, 1)
    assert got["2024-05", "ALL", "ALL"] == (9.0, 4, 2, 1)
    assert got["ALL", "ALL", None] == got["2024-06", "west", None] == (1.0, 1, 1, 0)
    copied = [x for x in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in x]
    assert len(copied) == 1 and "customer_id" not in copied[0]
