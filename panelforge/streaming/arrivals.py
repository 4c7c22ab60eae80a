"""When each customer's months first arrived in a feed, and when a whole quarter was there.

The store keeps one row per customer and month: the smallest delivery time.
Repeats, restatements and replayed batches change nothing, and a row that comes
late with an earlier time still counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.stored import current_partitions, write_version


def merge_arrivals(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Adds a batch of deliveries to the stored arrivals, rewriting only the months it touches."""
    rows = batch.select("cust_no", "month", "loaded_at").dropna()
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    if not months:
        return
    before = current_partitions(spark, store, "month", months)
    if before is not None:
        rows = rows.unionByName(before)
    write_version(rows.groupBy("cust_no", "month").agg(F.min("loaded_at").alias("loaded_at")), store, ("month",))


def readiness(customers: DataFrame, arrived: dict[str, DataFrame | None], months: int) -> DataFrame:
    """Per customer, when the last of so many ``months`` had arrived in each feed (``<feed>_at``) and in all (``ready_at``).

    ``arrived`` has each feed's arrivals in those months, or None where nothing came. A time
    is null while a month is missing; ``open_months`` counts the missing months of all feeds.
    """
    rows = [part.select("cust_no", "loaded_at", F.lit(feed).alias("feed")) for feed, part in arrived.items() if part is not None]
    none = customers.select("cust_no", F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit(None).cast("string").alias("feed"))
    on_roster = reduce(DataFrame.unionByName, rows).join(customers, "cust_no", "left_semi") if rows else none.limit(0)
    of = {feed: F.col("feed") == feed for feed in arrived}
    times = {f"{feed}_at": F.when(F.count_if(this) == months, F.max(F.when(this, F.col("loaded_at")))) for feed, this in of.items()}
    found = none.unionByName(on_roster).groupBy("cust_no").agg(
        *[time.alias(name) for name, time in times.items()],
        (F.lit(months * len(arrived)) - F.count("feed")).cast("int").alias("open_months"))
    return found.select("cust_no", *times, F.when(F.col("open_months") == 0, F.greatest(*times)).alias("ready_at"), "open_months")
