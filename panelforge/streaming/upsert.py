"""Streaming upsert of snapshot deliveries into a stored, period-partitioned panel.

The store keeps, per key, its *candidates*: the newest row, or two different
rows where several share the newest ``loaded_at``. A key with one candidate is
resolved; a tie stays unresolved until a later delivery supersedes it. Because
``candidates(candidates(A) + B)`` resolves as ``A + B`` does, each micro-batch
merges only the periods it touches and writes them as a new version of the store.

The merge is idempotent, so a batch replayed after a failure changes nothing;
the streaming checkpoint records committed batches, so a restarted query
resumes after the last one. Late rows apply however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import period_of_month
from panelforge.operators.resolve import newest_candidates, resolve_snapshots
from panelforge.sources.stored import current_partitions, write_version

KEY = ("cust_no", "month")


def merge_batch(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Merges one batch of deliveries into the stored candidates, rewriting only touched periods."""
    rows = batch.dropna(subset=list(KEY)).withColumn("period", period_of_month("month"))
    periods = [r["period"] for r in rows.select("period").distinct().collect()]
    if not periods:
        return
    before = current_partitions(spark, store, "period", periods)
    merged = rows if before is None else before.unionByName(rows)
    write_version(newest_candidates(merged), store, ("period",))


def resolved_from_store(spark: SparkSession, store: str, columns: list[str]) -> DataFrame | None:
    """The current resolved panel: keys with a single newest candidate; None when nothing is stored."""
    stored = current_partitions(spark, store, "period")
    if stored is None:
        return None
    resolved = resolve_snapshots(stored.select(*columns))
    return resolved.select(*KEY, period_of_month("month").alias("period"), *[c for c in columns if c not in KEY])
