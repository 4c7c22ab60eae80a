"""History of a snapshot feed: every version of a row, with the time for which it was valid.

The store keeps one row per customer, month and delivery time: the delivered
values, and whether different rows came with the same time (``disputed``). Such a
moment has no version, but it ends the one before. Merging is one aggregation and
repeating it changes nothing, so deliveries may come in any order, late or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import period_of_month
from panelforge.sources.stored import current_partitions, write_version

MOMENT = ("cust_no", "month", "loaded_at")


def moments(rows: DataFrame) -> DataFrame:
    """One row per customer, month and delivery time, with ``disputed``; rows that lack one of the three are dropped.

    ``rows`` are deliveries, moments found before, or both; deliveries have a null ``disputed``.
    """
    values = [c for c in rows.columns if c not in (*MOMENT, "disputed")]
    row = F.struct(*values)
    found = rows.dropna(subset=list(MOMENT)).groupBy(*MOMENT).agg(
        F.max(row).alias("_top"), F.min(row).alias("_low"), F.coalesce(F.bool_or("disputed"), F.lit(False)).alias("_before"))
    return found.select(*MOMENT, *[F.col("_top")[c].alias(c) for c in values],
                        (F.col("_before") | ~F.col("_top").eqNullSafe(F.col("_low"))).alias("disputed"))


def merge_history(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Adds a batch of deliveries to the stored moments, rewriting only the periods it touches."""
    rows = batch.dropna(subset=list(MOMENT)).withColumn("disputed", F.lit(None).cast("boolean"))
    periods = [r["period"] for r in rows.select(period_of_month("month").alias("period")).distinct().collect()]
    if not periods:
        return
    before = current_partitions(spark, store, "period", periods)
    if before is not None:
        rows = rows.unionByName(before.drop("period"))
    write_version(moments(rows).withColumn("period", period_of_month("month")), store, ("period",))


def versions(found: DataFrame) -> DataFrame:
    """All versions in ``moments``: ``cust_no, month, period``, values, ``valid_from`` and ``valid_to`` (null: still valid).

    The next moment is looked up within a day first and then among days, so a
    placeholder customer with very many deliveries is spread over tasks.
    """
    day = ["cust_no", "month", "_day"]
    dated = found.withColumn("_day", F.to_date("loaded_at"))
    days = dated.groupBy(*day).agg(F.min("loaded_at").alias("_first"))
    following = days.select(*day, F.lead("_first").over(Window.partitionBy("cust_no", "month").orderBy("_day")).alias("_next_day"))
    ended = dated.withColumn("_next", F.lead("loaded_at").over(Window.partitionBy(*day).orderBy("loaded_at")))
    values = [c for c in found.columns if c not in (*MOMENT, "disputed", "period")]
    return ended.join(following, day).filter("not disputed").select(
        "cust_no", "month", period_of_month("month").alias("period"), *values,
        F.col("loaded_at").alias("valid_from"), F.coalesce("_next", "_next_day").alias("valid_to"))


def state_at(found: DataFrame, time: dt.datetime) -> DataFrame:
    """The resolved panel as it stood at ``time``: the versions valid then, with their ``loaded_at``."""
    values = [c for c in found.columns if c not in (*MOMENT, "disputed", "period")]
    known = found.filter(F.col("loaded_at") <= F.lit(time).cast("timestamp_ntz"))
    newest = known.groupBy("cust_no", "month").agg(F.max(F.struct("loaded_at", "disputed", *values)).alias("_row"))
    return newest.filter("not _row.disputed").select(
        "cust_no", "month", period_of_month("month").alias("period"), *[F.col("_row")[c].alias(c) for c in (*values, "loaded_at")])
