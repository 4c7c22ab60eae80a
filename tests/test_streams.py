"""Streams over tables stored as folders, with deliveries that arrive between runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.operators.resolve import resolve_snapshots
from panelforge.plans import delivery_queries
from panelforge.sources.tables import FEEDS, read_table


def test_a_second_delivery_continues_the_stream(spark, sf0001, tmp_path):
    for feed in FEEDS:
        first = read_table(spark, sf0001, feed.table).filter(F.col("month") != 12)
        first.repartition(3).write.parquet(f"{tmp_path}/{feed.table}.parquet")
    wanted = read_table(spark, sf0001, "asset_snapshots").filter("cust_no is not null")
    keys = lambda rows: resolve_snapshots(rows).count()  # the same deliveries in one batch
    assert delivery_queries.panel_stream_upsert(spark, str(tmp_path)).count() == keys(wanted.filter(F.col("month") != 12))
    late = read_table(spark, sf0001, "asset_snapshots").filter(F.col("month") == 12)
    late.write.mode("append").parquet(f"{tmp_path}/asset_snapshots.parquet")
    assert delivery_queries.panel_stream_upsert(spark, str(tmp_path)).count() == keys(wanted)
