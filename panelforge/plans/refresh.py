"""Keeps a stored feature table up to date as feeds deliver late rows and restatements.

Only customers whose resolved inputs changed are computed anew. A late delivery
can change only the customers and months it holds rows for, so those alone are
resolved before and after it and compared. Features are relative to a feed's latest
period; when that moves, every customer's features change and all are built anew.

The stored table is partitioned by a hash of the customer, and only partitions
with a changed customer are written again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import total_assets
from panelforge.operators.panel import roster_filter
from panelforge.operators.resolve import resolve_snapshots
from panelforge.plans.features import KEY, Tables, assemble, feature_blocks, quarter_extract
from panelforge.plans.runs import SCORING, Run
from panelforge.sources.stored import current_partitions, folder_for_run, newest_version, stored_for_run, write_version
from panelforge.sources.tables import ASSET_FEED, FEEDS, Feed

PARTS = 64
PART = "part"
STORED_UNTIL = dt.datetime(2020, 4, 11)


def latest_periods(tables: Tables, run: Run) -> dict[str, int | None]:
    """Each feed's latest period among the run's resolved rows; months are resolved one by one, newest first."""
    def latest(feed: Feed) -> int | None:
        period = lambda month: month if month > 6 else month + 12
        for month in sorted(run.months, key=period, reverse=True):
            rows = roster_filter(tables.feed(feed).filter(F.col("month") == month), tables.quarter_rosters, run.roster_quarter)
            if not resolve_snapshots(rows).isEmpty():
                return period(month)
        return None

    return {feed.name: latest(feed) for feed in FEEDS}


def _write(features: DataFrame, path: str) -> None:
    part = F.pmod(F.xxhash64(KEY), F.lit(PARTS)).cast("int")
    write_version(features.withColumn(PART, part).repartition(PART), f"{path}/features", (PART,))


def _write_state(spark: SparkSession, latest: dict[str, int | None], path: str) -> None:
    write_version(spark.createDataFrame(list(latest.items()), "feed string, latest int").coalesce(1), f"{path}/latest")


def store_features(tables: Tables, run: Run, path: str) -> None:
    """Builds a run's feature table from all its customers and stores it."""
    _write(assemble(feature_blocks(tables, run)), path)
    _write_state(tables.spark, latest_periods(tables, run), path)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The feature table as the store holds it."""
    return current_partitions(spark, f"{path}/features", PART).drop(PART)


def changed_months(before: Tables, after: Tables, feed: Feed, run: Run, customers: DataFrame) -> DataFrame:
    """``cust_no, month`` where the resolved row of a feed differs between two states of the deliveries.

    ``before`` ends at its ``loaded_until``; ``after`` has later rows too. A row differs
    if it exists in one state only or has another value; the delivery time alone makes no
    difference.
    """
    rows = after.feed(feed).filter(F.col("month").isin(*run.months)).join(customers, KEY, "left_semi")
    known = F.col("loaded_at") <= F.lit(before.loaded_until).cast("timestamp_ntz")
    touched = rows.filter(~known).select(KEY, "month").distinct()
    rows = stored_for_run(rows.join(touched, [KEY, "month"], "left_semi"))
    state = lambda found, name: resolve_snapshots(found).select(KEY, "month", F.struct(*feed.values).alias(name))
    both = state(rows.filter(known), "old").join(state(rows, "new"), [KEY, "month"], "full_outer")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(KEY, "month")


def refresh_features(before: Tables, after: Tables, run: Run, path: str) -> DataFrame:
    """Brings the table stored from ``before`` up to ``after``; returns the changed customers and their changed months per feed."""
    spark = after.spark
    customers = quarter_extract(after.life_events, after.quarter_rosters, run.roster_quarter).select(KEY)
    months = [changed_months(before, after, feed, run, customers).select(KEY, F.lit(feed.name).alias("feed")) for feed in FEEDS]
    changed = stored_for_run(reduce(DataFrame.union, months).groupBy(KEY).agg(
        *[F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_months") for feed in FEEDS]))
    latest = latest_periods(after, run)
    if latest != dict(map(tuple, newest_version(spark, f"{path}/latest").collect())):
        store_features(after, run, path)
        return changed
    parts = [r[0] for r in changed.select(F.pmod(F.xxhash64(KEY), F.lit(PARTS)).cast("int")).distinct().collect()]
    if parts:
        some = Tables(spark, after.tables_dir, after.loaded_until, only=changed)
        kept = current_partitions(spark, f"{path}/features", PART, parts).drop(PART).join(changed, KEY, "left_anti")
        _write(kept.unionByName(assemble(feature_blocks(some, run, latest))), path)
    return changed


def feature_refresh(spark: SparkSession, tables_dir: str, stored_until: dt.datetime = STORED_UNTIL) -> DataFrame:
    """Stores the scoring features as known at ``stored_until``, applies all later deliveries, and reports the customers that changed.

    Per customer: changed months in each feed, and total assets in the run's last month before and after.
    """
    path, before, after = folder_for_run(spark), Tables(spark, tables_dir, stored_until), Tables(spark, tables_dir)
    store_features(before, SCORING, path)
    changed = refresh_features(before, after, SCORING, path)

    def totals(tables: Tables, name: str) -> DataFrame:
        last = tables.feed(ASSET_FEED).filter(F.col("month") == SCORING.months[-1]).join(changed, KEY, "left_semi")
        return resolve_snapshots(last).select(KEY, total_assets().alias(name))

    return (changed.join(totals(before, "total_assets_before"), KEY, "left").join(totals(after, "total_assets_after"), KEY, "left")
            .select(KEY, "asset_months", "deposit_months", "behaviour_months", "total_assets_before", "total_assets_after"))
