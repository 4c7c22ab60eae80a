"""History and arrivals of a feed whose deliveries come late, twice, in conflict and in any order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.operators.resolve import resolve_snapshots
from panelforge.plans import delivery_queries
from panelforge.sources.stored import current_partitions
from panelforge.sources.tables import ASSET_FEED, FEEDS, read_table
from panelforge.streaming.arrivals import merge_arrivals, readiness
from panelforge.streaming.history import merge_history, state_at, versions

DAY = dt.datetime(2020, 1, 5, 9)
SCHEMA = "cust_no string, month int, v double, loaded_at timestamp_ntz"


def _at(hours: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


# Made-up deliveries: a repeat, a null value, a conflict at hour 30, a return to older values, and a row without a customer.
ROWS = [("a", 1, 1.0, _at(0)), ("a", 1, 1.0, _at(0)), ("a", 1, None, _at(2)), ("a", 1, 3.0, _at(30)), ("a", 1, 4.0, _at(30)),
        ("a", 1, 1.0, _at(50)), ("a", 7, 9.0, _at(1)), (None, 1, 5.0, _at(0))]
VERSIONS = {("a", 1, 13, 1.0, _at(0), _at(2)), ("a", 1, 13, None, _at(2), _at(30)), ("a", 1, 13, 1.0, _at(50), None), ("a", 7, 7, 9.0, _at(1), None)}


def test_history_does_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    for name, order in (("onward", ROWS), ("backward", ROWS[::-1]), ("repeated", ROWS + ROWS)):
        for row in [order[:4], order[4:]]:
            merge_history(spark, spark.createDataFrame(row, SCHEMA), f"{tmp_path}/{name}")
        found = versions(current_partitions(spark, f"{tmp_path}/{name}", "period")).collect()
        assert len(found) == 4 and {tuple(r) for r in found} == VERSIONS


def test_any_past_state_is_what_was_resolved_then(spark, odd, tmp_path):
    raw = read_table(spark, odd, ASSET_FEED.table)
    late, early = raw.filter("month % 2 = 0"), raw.filter("month % 2 = 1")
    for batch in (late, early):
        merge_history(spark, batch, str(tmp_path))
    stored = current_partitions(spark, str(tmp_path), "period")
    history = versions(stored)
    first, last = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    for time in (first - dt.timedelta(1), first + (last - first) / 2, last):
        wanted = resolve_snapshots(raw.filter(F.col("loaded_at") <= F.lit(time).cast("timestamp_ntz")))
        at = F.lit(time).cast("timestamp_ntz")
        valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        for found in (state_at(stored, time), valid.withColumnRenamed("valid_from", "loaded_at")):
            rows = found.select(*wanted.columns)
            assert rows.exceptAll(wanted).isEmpty() and wanted.exceptAll(rows).isEmpty()


def test_a_later_file_joins_the_history_and_the_arrivals(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "quarter_rosters").write.parquet(f"{tmp_path}/quarter_rosters.parquet")
    for feed in FEEDS:
        read_table(spark, sf0001, feed.table).filter("month != 2").write.parquet(f"{tmp_path}/{feed.table}.parquet")
    before = delivery_queries.scoring_readiness_stream(spark, str(tmp_path))
    assert before.filter("ready_at is null and open_months >= 3").count() == before.count() > 0
    assert delivery_queries.snapshot_history(spark, str(tmp_path)).filter("month = 2").isEmpty()
    for feed in FEEDS:
        read_table(spark, sf0001, feed.table).filter("month = 2").write.mode("append").parquet(f"{tmp_path}/{feed.table}.parquet")
    for query in (delivery_queries.scoring_readiness_stream, delivery_queries.snapshot_history):
        rows, wanted = query(spark, str(tmp_path)), query(spark, sf0001)
        assert rows.exceptAll(wanted).isEmpty() and wanted.exceptAll(rows).isEmpty() and not rows.isEmpty()


def test_readiness_counts_first_arrivals(spark, tmp_path):
    rows = [("a", 1, 0.0, _at(5)), ("a", 1, 0.0, _at(3)), ("a", 2, 0.0, _at(4)), ("b", 1, 0.0, _at(1)), ("stranger", 1, 0.0, _at(1))]
    for row in rows:
        merge_arrivals(spark, spark.createDataFrame([row], SCHEMA), f"{tmp_path}/x")
    customers = spark.createDataFrame([("a",), ("b",), ("c",)], "cust_no string")
    x = current_partitions(spark, f"{tmp_path}/x", "month", [1, 2])
    assert sorted(map(tuple, readiness(customers, {"x": x, "y": x}, 2).collect())) == [
        ("a", _at(4), _at(4), _at(4), 0), ("b", None, None, None, 2), ("c", None, None, None, 4)]
    assert {tuple(r) for r in readiness(customers, {"x": x, "y": None}, 2).collect()} == {
        ("a", _at(4), None, None, 2), ("b", None, None, None, 3), ("c", None, None, None, 4)}
    assert readiness(customers, {"x": None, "y": None}, 2).filter("open_months = 4").count() == 3
