"""Comparison of stored table versions."""

from __future__ import annotations

import datetime as dt

from goldleaf.plans import versions
from goldleaf.sources.catalog import TableStore
from goldleaf.sources.storage import new_run_location, unique_table_name

SCHEMA = "order_id long, amount_clean double, order_date_clean date, status_clean string"
DAY = dt.date(2024, 1, 1)


def test_only_changed_buckets_are_compared(spark):
    store = TableStore(spark, new_run_location(spark, "versions"))
    before = [(i, 1.0, DAY, None) for i in range(500)]
    after = [r for r in before if r[0] != 3] + [(900, 2.0, DAY, "NEW")]
    after[10] = (after[10][0], 1.0, DAY, "NEW")
    names = [unique_table_name("version") for _ in range(3)]
    for name, rows in zip(names, (before, after, before[::-1])):
        versions.store_version(store, spark.createDataFrame(rows, SCHEMA), name)
    assert versions.changed_buckets(store, names[0], names[2]) == []
    assert versions.version_diff(store, names[0], names[2]).count() == 0
    assert 1 <= len(versions.changed_buckets(store, names[0], names[1])) <= 3
    assert {tuple(r) for r in versions.version_diff(store, names[0], names[1]).collect()} == {
        (3, "deleted", 1.0, None, DAY, None, None, None), (900, "inserted", None, 2.0, None, DAY, None, "NEW"),
        (after[10][0], "updated", 1.0, 1.0, DAY, DAY, None, "NEW")}
