"""Queries over deliveries: ingest reports, stored panels and streaming jobs.

The streaming jobs read a folder of delivery files with a file-name filter,
so the same code reads one table file or a landing folder that keeps
growing. They run with an ``availableNow`` trigger: everything delivered so
far is processed, progress is committed to the streaming checkpoint, and a
later run resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.panel import roster_set, total
from panelforge.plans.runs import QUARTER_MONTHS, SCORING
from panelforge.session import work_dir
from panelforge.sources import ingest
from panelforge.sources.stored import current_partitions, newest_version, write_version
from panelforge.sources.tables import ASSET_FEED, BEHAVIOUR_FEED, FEEDS, SCHEMAS, Feed, read_table
from panelforge.streaming.arrivals import merge_arrivals, readiness
from panelforge.streaming.history import merge_history, moments, state_at, versions
from panelforge.streaming.upsert import merge_batch, resolved_from_store

STORE_VERSION = 2  # raise it when the stored tables change their layout
REQUESTED_MONTHS = (4, 5, 6, 7, 8, 9, 10, 11, 12, 1, 2, 3)


def _area(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """A folder under the shared working folder for one job on these tables.

    It belongs to the source folder alone, so new deliveries there continue
    what earlier runs stored.
    """
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)  # a URI is the same from any folder
    digest = hashlib.sha1(place.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/panelforge/{kind}/v{STORE_VERSION}-{digest}"


def feed_stream(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """A stream of one feed's deliveries, whether the table is one file or a folder of files.

    The character class makes the path a pattern, which Spark lists anew for
    every batch and resolves to either kind.
    """
    return spark.readStream.schema(SCHEMAS[feed.table]).parquet(f"{tables_dir}/{feed.table}.parque[t]")


# Batch ingest -----------------------------------------------------------------------

def panel_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: rows read, null keys, repeats, superseded, conflicting and kept rows.

    Also brings each feed's stored panel (partitioned by period) and its
    quarantined rows up to date.
    """
    return ingest.ingest_all(spark, tables_dir, _area(spark, tables_dir, "ingest"))


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the three stored panels up to date with the deliveries and returns the asset panel."""
    out = _area(spark, tables_dir, "ingest")
    ingest.ingest_all(spark, tables_dir, out)
    return ingest.stored_panel(spark, ASSET_FEED, out)


def quarantine_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is still held back from the three panels after all deliveries, and why, for the sender to correct."""
    out = _area(spark, tables_dir, "ingest")
    ingest.ingest_all(spark, tables_dir, out)
    return reduce(DataFrame.union, [ingest.held_back(ingest.stored_quarantine(spark, feed, out), feed) for feed in FEEDS])


def tolerant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the months April 2019 to March 2020 each feed delivered, and how many rows."""
    return ingest.tolerant_scan(spark, tables_dir, REQUESTED_MONTHS)


# Streaming ----------------------------------------------------------------------------

def _run_upsert(spark: SparkSession, tables_dir: str, feed: Feed, on_batch=None) -> str:
    area = _area(spark, tables_dir, "streams") + f"/{feed.name}"
    stream = feed_stream(spark, tables_dir, feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, f"{area}/store")
        if on_batch is not None:
            on_batch(batch, batch_id)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{area}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return area


def panel_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams asset deliveries into the stored panel and returns the current resolved rows."""
    area = _run_upsert(spark, tables_dir, ASSET_FEED)
    resolved = resolved_from_store(spark, f"{area}/store", ASSET_FEED_COLUMNS)
    if resolved is None:
        return (spark.createDataFrame([], SCHEMAS[ASSET_FEED.table]).withColumn("period", F.lit(0))
                .select("cust_no", "month", "period", *ASSET_FEED.values, "loaded_at"))
    return resolved


ASSET_FEED_COLUMNS = ["cust_no", "month", *ASSET_FEED.values, "loaded_at"]
BEHAVIOUR_FEED_COLUMNS = ["cust_no", "month", *BEHAVIOUR_FEED.values, "loaded_at"]


def _quarter_of_month() -> F.Column:
    expr = None
    for q, months in QUARTER_MONTHS.items():
        cond = F.col("month").isin(*months)
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr


def behaviour_totals(resolved: DataFrame) -> DataFrame:
    """Per quarter and customer: resolved months, and sums of logins, transfers and flows."""
    rows = resolved.withColumn("quarter", _quarter_of_month()).filter(F.col("quarter").isNotNull())
    both = F.col("B3").isNotNull() & F.col("B5").isNotNull()
    return rows.groupBy("quarter", "cust_no").agg(
        F.count(F.lit(1)).alias("months"),
        total("B1").cast("bigint").alias("B1_sum"),
        total("B2").cast("bigint").alias("B2_sum"),
        total("B4").cast("bigint").alias("B4_sum"),
        total(F.when(both, F.col("B3") + F.col("B5"))).cast("double").alias("turnover_sum"),
        total(F.when(both, F.col("B3") - F.col("B5"))).cast("double").alias("net_inflow_sum"),
    )


def behaviour_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams behaviour deliveries and keeps running quarter totals per customer.

    After each batch the totals of the quarters it touched are recomputed
    from the resolved store and those quarter partitions are replaced, so a
    restatement replaces the old month's contribution instead of adding to it.
    """
    area = _area(spark, tables_dir, "streams") + "/behaviour"
    totals_path = f"{area}/totals"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        quarters = [r["quarter"] for r in batch.select(_quarter_of_month().alias("quarter"))
                    .filter(F.col("quarter").isNotNull()).distinct().collect()]
        if not quarters:
            return
        resolved = resolved_from_store(spark, f"{area}/store", BEHAVIOUR_FEED_COLUMNS)
        if resolved is not None:
            write_version(behaviour_totals(resolved).filter(F.col("quarter").isin(*quarters)), totals_path, ("quarter",))

    _run_upsert(spark, tables_dir, BEHAVIOUR_FEED, on_batch=refresh)
    stored = current_partitions(spark, totals_path, "quarter")
    if stored is None:
        schema = "quarter string, cust_no string, months bigint, B1_sum bigint, B2_sum bigint, " \
                 "B4_sum bigint, turnover_sum double, net_inflow_sum double"
        return spark.createDataFrame([], schema)
    return stored.select("quarter", "cust_no", "months", "B1_sum", "B2_sum", "B4_sum",
                         "turnover_sum", "net_inflow_sum")


def delivery_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and delivery day: rows, distinct customers and distinct months delivered.

    Three streaming aggregations over the union of the feeds: a count, and a
    count after streaming de-duplication of (feed, day, customer) and of
    (feed, day, month). Nothing is dropped as late, so their state keeps every
    (feed, day) seen.
    """
    area = _area(spark, tables_dir, "streams") + "/deliveries"
    parts = [feed_stream(spark, tables_dir, feed)
             .select(F.lit(feed.name).alias("feed"), F.to_date("loaded_at").alias("delivery_date"),
                     "cust_no", "month")
             for feed in FEEDS]
    deliveries = parts[0].unionByName(parts[1]).unionByName(parts[2])
    measures = {
        "rows": deliveries.groupBy("feed", "delivery_date").agg(F.count(F.lit(1)).alias("rows")),
        "customers": (deliveries.filter(F.col("cust_no").isNotNull())
                      .select("feed", "delivery_date", "cust_no").dropDuplicates()
                      .groupBy("feed", "delivery_date").agg(F.count(F.lit(1)).alias("customers"))),
        "months": (deliveries.select("feed", "delivery_date", "month").dropDuplicates()
                   .groupBy("feed", "delivery_date").agg(F.count(F.lit(1)).alias("months"))),
    }
    for name, agg in measures.items():
        target = f"{area}/{name}"

        def write(batch: DataFrame, batch_id: int, target=target) -> None:
            write_version(batch, target)

        query = (agg.writeStream.outputMode("complete").foreachBatch(write)
                 .option("checkpointLocation", f"{area}/checkpoint_{name}").trigger(availableNow=True).start())
        query.awaitTermination()
    rows, customers, months = (newest_version(spark, f"{area}/{name}") for name in measures)
    return (rows.join(customers, ["feed", "delivery_date"], "left").join(months, ["feed", "delivery_date"], "left")
            .select("feed", "delivery_date", "rows",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("months", F.lit(0)).cast("bigint").alias("months")))


def _follow(spark: SparkSession, tables_dir: str, feed: Feed, kind: str,
            merge: Callable[[SparkSession, DataFrame, str], None]) -> str:
    """Merges what a feed delivered since the last run into a store of this ``kind``, and returns the store's path."""
    area = f"{_area(spark, tables_dir, kind)}/{feed.name}"
    query = (feed_stream(spark, tables_dir, feed).writeStream
             .foreachBatch(lambda batch, _: merge(spark, batch, f"{area}/store"))
             .option("checkpointLocation", f"{area}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return f"{area}/store"


def feed_history(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The stored moments of a feed, brought up to date with its deliveries."""
    stored = current_partitions(spark, _follow(spark, tables_dir, feed, "history", merge_history), "period")
    if stored is None:
        stored = moments(spark.createDataFrame([], SCHEMAS[feed.table]).withColumn("disputed", F.lit(False)))
    return stored.select("cust_no", "month", *feed.values, "loaded_at", "disputed")


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the history of the three feeds up to date and returns every version of the asset feed's rows."""
    histories = {feed.name: feed_history(spark, tables_dir, feed) for feed in FEEDS}
    return versions(histories[ASSET_FEED.name])


def panel_at(spark: SparkSession, tables_dir: str, feed: Feed, time: dt.datetime) -> DataFrame:
    """A feed's resolved panel as it stood at ``time``, from the feed's history."""
    return state_at(feed_history(spark, tables_dir, feed), time)


def scoring_readiness_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the three feeds and tells when each rostered customer's first quarter was fully delivered."""
    months = QUARTER_MONTHS[SCORING.roster_quarter]
    arrived = {feed.name: current_partitions(spark, _follow(spark, tables_dir, feed, "arrivals", merge_arrivals), "month", list(months))
               for feed in FEEDS}
    roster = roster_set(read_table(spark, tables_dir, "quarter_rosters"), SCORING.roster_quarter)
    return readiness(roster, arrived, len(months))
