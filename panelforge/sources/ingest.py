"""Ingest of the monthly feeds: checked reads, key validation, quarantine and stored panels.

Every delivered row gets one reason:

- ``null_key``: no customer key;
- ``exact_repeat``: a copy beyond the first of an identical row;
- ``superseded``: a distinct row of a key whose single newest row is another;
- ``conflicting``: a distinct row of a key whose newest ``loaded_at`` is shared
  by different rows (the key cannot be resolved and is held back);
- ``kept``: the one current row of its key.

Null-key and conflicting rows are stored in a quarantine table with their
reason; kept rows form the resolved panel, partitioned by period so later jobs
prune by period. A feed is classified by aggregations alone, each with a
partial step before its shuffle, so a placeholder key with a large share of
all rows is no heavier than others.

A later run looks at a checksum of every month and classifies, resolves and
stores only the months that changed. Where delivered files are archived once they
are loaded, ``keep_archived`` merges what is new with a ledger of all rows ever
delivered, so that rows whose files are gone keep their part in the panel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import period_of_month
from panelforge.sources.stored import current_partitions, newest_version, stored_for_run, write_version
from panelforge.sources.tables import FEEDS, SCHEMAS, Feed, read_table

COUNTS = ("rows_read", "null_key", "exact_repeat", "superseded", "conflicting", "rows_kept")


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Every different row once, and in ``copies`` how often it was delivered."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def classify_keys(distinct: DataFrame) -> DataFrame:
    """Per customer and month: ``newest`` (``loaded_at``, how many different rows share it, one of them), and row counts.

    ``rows`` counts deliveries and ``distinct_rows`` different ones. Null keys
    form one group a month.
    """
    values = F.struct(*[c for c in distinct.columns if c not in ("cust_no", "month", "loaded_at", "copies")])
    versions = distinct.groupBy("cust_no", "month", "loaded_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"), F.max(values).alias("row"))
    return versions.groupBy("cust_no", "month").agg(
        F.max(F.struct("loaded_at", "n", "row")).alias("newest"),
        F.sum("n").alias("distinct_rows"), F.sum("copies").alias("rows"))


def kept_rows(keys: DataFrame, columns: list[str]) -> DataFrame:
    """The resolved panel of classified keys, with its period."""
    value = {"cust_no": F.col("cust_no"), "month": F.col("month"), "loaded_at": F.col("newest.loaded_at")}
    return (keys.filter("cust_no is not null and month is not null and newest.n = 1")
            .select(*[value.get(c, F.col("newest.row")[c]).alias(c) for c in columns], period_of_month("month").alias("period")))


def month_report(keys: DataFrame) -> DataFrame:
    """Per month, how many rows were read and what became of them."""
    known, single = F.col("cust_no").isNotNull(), F.col("newest.n") == 1
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")
    counts = {
        "rows_read": total(F.lit(True), F.col("rows")),
        "null_key": total(~known, F.col("rows")),
        "exact_repeat": total(known, F.col("rows") - F.col("distinct_rows")),
        "superseded": total(known & single, F.col("distinct_rows") - 1),
        "conflicting": total(known & ~single, F.col("distinct_rows")),
        "rows_kept": total(known & single, F.lit(1)),
    }
    return keys.groupBy("month").agg(*[counts[c].alias(c) for c in COUNTS])


def quarantine_rows(distinct: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows held back, with their ``copies`` and ``reason``: all null-key rows, and all different rows of a conflicting key.

    The conflicting keys are stored first, so their size is known: Spark sends
    them to all tasks while they are few, and splits skewed keys otherwise.
    """
    nulls = distinct.filter(F.col("cust_no").isNull()).withColumn("reason", F.lit("null_key"))
    conflicts = stored_for_run(keys.filter("cust_no is not null and newest.n > 1").select("cust_no", "month"))
    rows = distinct.join(conflicts, ["cust_no", "month"], "left_semi").select(*distinct.columns)
    return nulls.unionByName(rows.withColumn("reason", F.lit("conflicting")))


def ingest_feed(spark: SparkSession, tables_dir: str, feed: Feed, out_dir: str, keep_archived: bool = False) -> DataFrame:
    """Checks a feed, brings its stored panel and quarantine up to date, and returns its report per month.

    ``out_dir`` holds what earlier runs stored. By default the table is all there
    is: rows that it no longer has leave the panel. With ``keep_archived`` they stay,
    from the first run with this setting on. The months' checksums are written
    last, so an interrupted run is repeated in full by the next one.
    """
    raw = read_table(spark, tables_dir, feed.table)
    out = f"{out_dir}/{feed.name}"
    checksum = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")))
    sums = {r["month"]: r["checksum"] for r in raw.groupBy("month").agg(checksum.alias("checksum")).collect()}
    state = newest_version(spark, f"{out}/months")
    known = {} if state is None else {r["month"]: r for r in state.collect()}
    changed = [m for m, found in sums.items() if m not in known or known[m]["checksum"] != found]
    gone = set() if keep_archived else set(known) - set(sums)
    if changed or gone or state is None:
        rows = distinct_rows(raw.filter(F.col("month").isin(changed)))
        if keep_archived:
            before = current_partitions(spark, f"{out}/ledger", "month", changed)
            if before is not None:
                rows = rows.unionByName(before).groupBy(*raw.columns).agg(F.max("copies").alias("copies"))
            rows = stored_for_run(rows)
            write_version(rows, f"{out}/ledger", ("month",))
        keys = stored_for_run(classify_keys(rows))
        write_version(kept_rows(keys, raw.columns), f"{out}/panel", ("period",))
        write_version(quarantine_rows(rows, keys), f"{out}/quarantine", ("month",))
        fresh = [(r["month"], *[r[c] for c in COUNTS], sums[r["month"]]) for r in month_report(keys).collect()]
        same = [(m, *[r[c] for c in COUNTS], r["checksum"]) for m, r in known.items() if m not in gone and m not in changed]
        schema = "month int, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", checksum string"
        write_version(spark.createDataFrame(fresh + same, schema), f"{out}/months")
    return newest_version(spark, f"{out}/months").select(F.lit(feed.name).alias("feed"), "month", *COUNTS)


def stored_quarantine(spark: SparkSession, feed: Feed, out_dir: str) -> DataFrame:
    """The rows of a feed that are still held back, with their ``copies`` and ``reason``.

    A month whose last such row was settled by a later delivery has no new
    partition, so the months' report decides which partitions count.
    """
    held = newest_version(spark, f"{out_dir}/{feed.name}/months").filter("null_key + conflicting > 0")
    rows = current_partitions(spark, f"{out_dir}/{feed.name}/quarantine", "month", [r["month"] for r in held.collect()])
    columns = [*SCHEMAS[feed.table].fieldNames(), "copies", "reason"]
    if rows is None:
        rows = spark.createDataFrame([], SCHEMAS[feed.table]).withColumns({"copies": F.lit(0).cast("long"), "reason": F.lit("")})
    return rows.select(*columns)


def held_back(quarantine: DataFrame, feed: Feed) -> DataFrame:
    """One row per month and customer held back: why, how many rows, the latest delivery, and the columns in dispute there."""
    last = quarantine.groupBy("month", "cust_no", "reason").agg(
        F.max("loaded_at").alias("last_loaded_at"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("different"))
    newest = quarantine.filter("reason = 'conflicting'").groupBy("month", "cust_no", "loaded_at").agg(
        *[(F.count_distinct(c) + F.bool_or(F.col(c).isNull()).cast("int") > 1).alias(c) for c in feed.values])
    disputed = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in feed.values])
    newest = newest.select(F.col("month").alias("_month"), F.col("cust_no").alias("_cust_no"), "loaded_at", disputed.alias("disputed"))
    same = (F.col("month") == F.col("_month")) & (F.col("cust_no") == F.col("_cust_no")) & (F.col("last_loaded_at") == F.col("loaded_at"))
    conflict = F.col("reason") == "conflicting"
    return last.join(newest, same, "left").select(
        F.lit(feed.name).alias("feed"), "month", "cust_no", F.when(conflict, F.lit("conflict")).otherwise(F.col("reason")).alias("reason"),
        F.when(conflict, F.col("different")).otherwise(F.col("copies")).alias("rows"), "last_loaded_at", "disputed")


def stored_panel(spark: SparkSession, feed: Feed, out_dir: str) -> DataFrame:
    """The resolved panel that ``ingest_feed`` stored: ``cust_no, month, period``, values and ``loaded_at``."""
    columns = ["cust_no", "month", "period", *feed.values, "loaded_at"]
    months = newest_version(spark, f"{out_dir}/{feed.name}/months").filter("rows_kept > 0")
    periods = [r["period"] for r in months.select(period_of_month("month").alias("period")).collect()]
    panel = current_partitions(spark, f"{out_dir}/{feed.name}/panel", "period", periods)
    if panel is None:
        panel = spark.createDataFrame([], SCHEMAS[feed.table]).withColumn("period", period_of_month("month"))
    return panel.select(*columns)


def ingest_all(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The ingest report of the three feeds."""
    return reduce(DataFrame.unionByName, [ingest_feed(spark, tables_dir, feed, out_dir) for feed in FEEDS])


class NoMonthLoaded(RuntimeError):
    """None of the requested months of a feed has any row."""


def tolerant_scan(spark: SparkSession, tables_dir: str, months: tuple[int, ...]) -> DataFrame:
    """Per feed and requested month: the rows delivered, and whether the month loaded or is missing.

    A missing month is reported, not an error; a feed with no requested month
    at all is an error, since every later job would silently shift its M.
    """
    parts = []
    requested = spark.createDataFrame([(m,) for m in months], "month int")
    for feed in FEEDS:
        raw = read_table(spark, tables_dir, feed.table).filter(F.col("month").isin(*months))
        counts = raw.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        per_month = (F.broadcast(requested).join(counts, "month", "left")
                     .select(F.lit(feed.name).alias("feed"), "month",
                             F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
        parts.append(per_month)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("status", F.when(F.col("rows") > 0, F.lit("loaded")).otherwise(F.lit("missing")))
    loaded = {r["feed"] for r in out.filter(F.col("rows") > 0).select("feed").distinct().collect()}
    empty = [f.name for f in FEEDS if f.name not in loaded]
    if empty:
        raise NoMonthLoaded(f"no requested month loaded for feeds {empty}")
    return out
