"""Streams that keep a table current order by order: late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from goldleaf.plans import streams
from goldleaf.plans.inputs import ORDER_RAW_SCHEMA

NOON = dt.datetime(2024, 5, 1, 12)


def hours(n: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=n)


def land(spark, folder: str, table: str, rows: list[tuple], schema: str) -> None:
    """Land rows as one more file of ``table``."""
    target = Path(folder, f"wave{len(os.listdir(folder))}")
    target.mkdir()
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), target / f"{table}.parquet")


def order(order_id: int, hour: float, status: str, amount: str = "5") -> tuple:
    return order_id, 1, "2024-05-01", amount, status, "east", hours(hour), "f", None


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing"), str(tmp_path / "run")


def test_late_landing_withdraws_an_alert(spark, landing):
    folder, root = landing
    read = lambda: {tuple(r) for r in streams.order_stream_stuck_orders(spark, f"{folder}/*", root).collect()}
    land(spark, folder, "order_raw", [order(1, 0, " new "), order(2, 0, "Pending"), order(3, 0, "SHIPPED"), order(4, 20, "NEW"),
                                         order(2, 24, "PENDING"), order(5, 30, "SHIPPED")], ORDER_RAW_SCHEMA)
    assert read() == {(1, hours(0), hours(24), None)}
    assert read() == {(1, hours(0), hours(24), None)}  # nothing new: nothing lost or repeated
    land(spark, folder, "order_raw", [order(1, 10, "SHIPPED"), order(4, 60, "SHIPPED")], ORDER_RAW_SCHEMA)
    assert read() == {(4, hours(20), hours(44), hours(60)), (2, hours(24), hours(48), None)}


def test_changes_match_whichever_side_comes_first(spark, landing):
    folder, root = landing
    read = lambda: {tuple(r) for r in streams.order_stream_change_match(spark, f"{folder}/*", root).collect()}
    days = lambda n: hours(24 * n)
    land(spark, folder, "order_change", [(1, 9, days(30), "web"), (1, 9, days(30), "web"), (2, None, days(31), "pos")], streams.ORDER_CHANGE_SCHEMA)
    land(spark, folder, "order_raw", [order(2, 0, "NEW"), order(3, 0, "NEW")], ORDER_RAW_SCHEMA)
    unmatched = (2, days(31), "pos", None, None, None)
    assert read() == {(1, days(30), "web", 9, None, None), unmatched}
    land(spark, folder, "order_raw", [order(1, 0, "NEW"), order(1, 24, "NEW", "x"), order(1, 24 * 31, "NEW")], ORDER_RAW_SCHEMA)
    assert read() == {(1, days(30), "web", 9, days(0), 5.0), (1, days(30), "web", 9, days(1), None), unmatched}


def test_streams_read_tables_stored_as_folders(spark, landing):
    folder, root = landing
    rows = [order(1, 0, "NEW"), order(2, 1, "NEW"), order(2, 1, "NEW")]
    stored = spark.createDataFrame(rows, ORDER_RAW_SCHEMA).repartition(2)
    stored.write.parquet(f"{folder}/order_raw.parquet")
    spark.range(3).selectExpr("timestamp_ntz'2024-05-01' AS timestamp", "id AS value").write.parquet(f"{folder}/rate_tick.parquet")
    counts = lambda: [tuple(r) for r in streams.order_stream_region_count(spark, folder, root).collect()]
    assert counts() == [("east", 3)]
    assert streams.order_stream_bronze_append(spark, folder, root).count() == 3
    assert streams.rate_stream_transform(spark, folder, root).count() == 3
    stored.limit(1).write.mode("append").parquet(f"{folder}/order_raw.parquet")
    assert counts() == [("east", 4)]
