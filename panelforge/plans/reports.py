"""Data-quality, coverage and class reports over the input tables.

These are the checks a data team runs before trusting a quarter's features:
key skew, late deliveries, gaps, roster churn, date validity and class balance.
All are grouped aggregations; top-k reports use ordered limits, which Spark
runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import columns as C
from panelforge.operators import panel as P
from panelforge.operators.metrics import cohen_kappa
from panelforge.plans import features as FE
from panelforge.plans.runs import QUARTER_END_DAY, QUARTER_MONTHS, QUARTERS, TRAINING
from panelforge.sources.tables import ASSET_FEED, BEHAVIOUR_FEED, DEPOSIT_FEED, FEEDS, MILESTONE_DATES

KEY = FE.KEY
LATE_AFTER_DAYS = 10
APPROX_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quarter_of_month(month: F.Column) -> F.Column:
    expr = None
    for q, months in QUARTER_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr


def _month_end(month: F.Column) -> F.Column:
    """00:00 on the first day after the calendar month (2019 for 7..12, 2020 for 1..6)."""
    year = F.when(month > 6, F.lit(2019)).otherwise(F.lit(2020))
    first = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("MONTH", F.lit(1), first)


# Labels and classes ---------------------------------------------------------------

def _labelled(tables: FE.Tables, quarter: str) -> DataFrame:
    labels = FE.quarter_labels(tables.quarter_labels, quarter, tables.quarter_rosters)
    return labels.filter(F.col("label").isNotNull())


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and balanced weights ``N / (K * n)`` per labelled quarter."""
    tables = FE.Tables(spark, tables_dir)
    parts = [_labelled(tables, q).withColumn("quarter", F.lit(q)) for q in ("Q3", "Q4")]
    counts = _union_all(parts).groupBy("quarter", "label").agg(F.count(F.lit(1)).alias("n"))
    per_quarter = counts.groupBy("quarter").agg(F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_K"))
    return (counts.join(F.broadcast(per_quarter), "quarter")
            .select("quarter", F.col("label").cast("int"), "n",
                    (F.col("_N") / (F.col("_K") * F.col("n"))).alias("weight")))


def _transitions(tables: FE.Tables) -> DataFrame:
    target = _labelled(tables, "Q4")
    history = FE.quarter_labels(tables.quarter_labels, "Q3").withColumnRenamed("label", "label_pre_q")
    return target.join(history, KEY, "left")


def previous_class_kappa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohen's kappa of last quarter's class (as prediction) against this quarter's."""
    pairs = _transitions(FE.Tables(spark, tables_dir)).filter(F.col("label_pre_q").isNotNull())
    return cohen_kappa(pairs, "label", "label_pre_q")


def label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving from last quarter's class (2 = no history) to this quarter's."""
    pairs = _transitions(FE.Tables(spark, tables_dir))
    return (pairs.select(F.coalesce("label_pre_q", F.lit(FE.NO_HISTORY)).cast("int").alias("label_pre_q"),
                         F.col("label").cast("int"))
            .groupBy("label_pre_q", "label").agg(F.count(F.lit(1)).alias("n")))


def label_asset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter and class: customers, mean quarter-end total assets and mean quarter logins."""
    tables = FE.Tables(spark, tables_dir)
    assets = FE.resolved_feed(tables, ASSET_FEED)
    behaviour = FE.resolved_feed(tables, BEHAVIOUR_FEED)
    parts = []
    for q in ("Q3", "Q4"):
        months = QUARTER_MONTHS[q]
        members = _labelled(tables, q)
        at_end = (assets.filter(F.col("month") == months[-1])
                  .select(KEY, C.total_assets().alias("_assets")))
        logins = (behaviour.filter(F.col("month").isin(*months)).groupBy(KEY)
                  .agg(P.total("B1").alias("_logins")))
        parts.append(members.join(at_end, KEY, "left").join(logins, KEY, "left")
                     .groupBy("label")
                     .agg(F.count(F.lit(1)).alias("customers"), F.avg("_assets").alias("mean_total_assets"),
                          F.avg("_logins").alias("mean_logins"))
                     .withColumn("quarter", F.lit(q)))
    return _union_all(parts).select("quarter", F.col("label").cast("int"), "customers",
                                    "mean_total_assets", "mean_logins")


# Feeds -----------------------------------------------------------------------------

def heaviest_keys(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per feed, the keys with the most raw rows and their share of all rows."""
    tables = FE.Tables(spark, tables_dir)
    parts = []
    for feed in FEEDS:
        raw = tables.feed(feed)
        all_rows = raw.select(F.count(F.lit(1))).scalar()
        ranked = (raw.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
                  .orderBy(F.desc("rows"), F.asc(KEY)).limit(top))
        # The window ranks the few rows left after the ordered limit.
        w = Window.orderBy(F.desc("rows"), F.asc(KEY))
        parts.append(ranked.select(F.lit(feed.name).alias("feed"),
                                   F.row_number().over(w).cast("int").alias("rank"),
                                   KEY, "rows", (F.col("rows") / all_rows).alias("share")))
    return _union_all(parts)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: rows, rows later than ten days after month end, and the greatest delay."""
    tables = FE.Tables(spark, tables_dir)
    parts = []
    for feed in FEEDS:
        raw = tables.feed(feed).withColumn("_end", _month_end(F.col("month")))
        deadline = F.timestamp_add("DAY", F.lit(LATE_AFTER_DAYS), F.col("_end"))
        parts.append(raw.groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("loaded_at") > deadline, True)).alias("late_rows"),
            F.max(F.timestamp_diff("MICROSECOND", F.col("_end"), F.col("loaded_at"))).alias("_delay"),
        ).select(F.lit(feed.name).alias("feed"), "month", "rows", "late_rows",
                 F.floor(F.col("_delay") / F.lit(C.MICROS_PER_DAY)).cast("bigint").alias("max_delay_days")))
    return _union_all(parts)


def approx_asset_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, approximate percentiles of customer total assets over the resolved feed."""
    panel = FE.resolved_feed(FE.Tables(spark, tables_dir), ASSET_FEED)
    values = panel.select("month", C.total_assets().alias("v")).filter(F.col("v").isNotNull())
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    per_month = values.groupBy("month").agg(F.percentile_approx("v", qs, 10000).alias("_vals"))
    return per_month.select(
        "month",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("v"))).alias("_i", "_qv"),
    ).select("month", F.col("_qv.q").alias("q"), F.col("_qv.v").alias("total_assets"))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month, an estimate of the distinct customers delivered (2% relative error)."""
    tables = FE.Tables(spark, tables_dir)
    parts = [tables.feed(feed).groupBy("month")
             .agg(F.approx_count_distinct(KEY, 0.005).alias("customers"))
             .select(F.lit(feed.name).alias("feed"), "month", "customers") for feed in FEEDS]
    return _union_all(parts)


def portfolio_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the bank's totals of each asset component over that quarter's roster."""
    tables = FE.Tables(spark, tables_dir)
    panel = FE.resolved_feed(tables, ASSET_FEED)
    rosters = tables.quarter_rosters.select(KEY, "quarter")
    on_roster = (panel.withColumn("quarter", _quarter_of_month(F.col("month")))
                 .join(rosters, [KEY, "quarter"], "left_semi"))
    comps = [f"X{i}" for i in range(1, 9)]
    return on_roster.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        *[P.total(c).alias(f"{c}_sum") for c in comps],
        P.total(C.total_assets()).alias("total_assets_sum"),
    )


# Customers and rosters -----------------------------------------------------------

def panel_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rostered customer, the span of months in the asset feed and the months missing inside it."""
    panel = FE.run_panel(FE.Tables(spark, tables_dir), ASSET_FEED, TRAINING)
    return (panel.groupBy(KEY).agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                                   F.count_distinct("period").cast("int").alias("months_present"))
            .withColumn("gaps", (F.col("last_period") - F.col("first_period") + 1
                                 - F.col("months_present")).cast("int")))


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who stayed on, joined or left the roster between consecutive quarters."""
    rosters = FE.Tables(spark, tables_dir).quarter_rosters
    parts = []
    for before, after in zip(QUARTERS[:-1], QUARTERS[1:]):
        a = P.roster_set(rosters, before).withColumn("_a", F.lit(True))
        b = P.roster_set(rosters, after).withColumn("_b", F.lit(True))
        both = a.join(b, KEY, "full_outer")
        parts.append(both.agg(
            F.count(F.when(F.col("_a") & F.col("_b"), True)).alias("stayed"),
            F.count(F.when(F.col("_a").isNull(), True)).alias("joined"),
            F.count(F.when(F.col("_b").isNull(), True)).alias("departed"),
        ).select(F.lit(before).alias("from_quarter"), F.lit(after).alias("to_quarter"),
                 "stayed", "joined", "departed"))
    return _union_all(parts)


def roster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, how many rostered customers each input covers, and off-roster extract rows.

    Every input says which customers it has in which quarter, and one grouping
    of all these marks replaces a join per input and quarter.
    """
    tables = FE.Tables(spark, tables_dir)
    quarter_of = F.create_map(*[F.lit(x) for q, months in QUARTER_MONTHS.items() for m in months for x in (m, q)])
    panel = lambda feed: FE.resolved_feed(tables, feed).withColumn("quarter", F.try_element_at(quarter_of, F.col("month")))
    sources = {
        "roster": tables.quarter_rosters, "with_events": tables.life_events, "with_profile": tables.customer_profiles,
        "with_label": tables.quarter_labels.filter(F.col("label").isNotNull()),
        "with_assets": panel(ASSET_FEED), "with_deposits": panel(DEPOSIT_FEED), "with_behaviour": panel(BEHAVIOUR_FEED)}
    marks = _union_all([rows.select(KEY, "quarter", F.lit(name).alias("mark")) for name, rows in sources.items()])
    customers = marks.groupBy(KEY, "quarter").agg(*[F.bool_or(F.col("mark") == name).alias(name) for name in sources])
    counts = customers.groupBy("quarter").agg(
        *[F.count_if(F.col("roster") & F.col(name)).alias(name) for name in sources],
        F.count_if(F.col("with_events") & ~F.col("roster")).alias("off_roster_events"))
    quarters = spark.createDataFrame([(q,) for q in QUARTERS], "quarter string")
    return quarters.join(counts, "quarter", "left").fillna(0).select("quarter", *sources, "off_roster_events")


def top_asset_movers(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The rostered customers whose total assets fell most from the previous quarter end to M."""
    panel = P.with_offset(FE.asset_measures(FE.run_panel(FE.Tables(spark, tables_dir), ASSET_FEED, TRAINING)))
    moves = (panel.groupBy(KEY)
             .agg(P.change_to("total_assets", 3).alias("total_assets_quarter_diff"),
                  P.at("total_assets", 0).alias("total_assets"))
             .filter(F.col("total_assets_quarter_diff").isNotNull()))
    ranked = moves.orderBy(F.asc("total_assets_quarter_diff"), F.asc(KEY)).limit(top)
    w = Window.orderBy(F.asc("total_assets_quarter_diff"), F.asc(KEY))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), KEY,
                         "total_assets_quarter_diff", "total_assets")


def tier_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rostered Q4 customers by coded tier and age band, with their mean December total assets."""
    tables = FE.Tables(spark, tables_dir)
    profiles = FE.profile_block(FE.quarter_extract(tables.customer_profiles, tables.quarter_rosters, "Q4"))
    december = (FE.resolved_feed(tables, ASSET_FEED).filter(F.col("month") == 12)
                .select(KEY, C.total_assets().alias("_assets")))
    return (profiles.join(december, KEY, "left").groupBy("I3", "I2")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("_assets").alias("mean_total_assets")))


# Milestone dates ------------------------------------------------------------------

def event_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter extract and milestone column: missing, too early, after the cut-off, valid."""
    events = FE.Tables(spark, tables_dir).life_events.dropDuplicates([KEY, "quarter"])
    earliest = F.lit(C.EARLIEST_VALID_DATE).cast("timestamp_ntz")
    parts = []
    for q in QUARTERS:
        end = F.lit(QUARTER_END_DAY[q]).cast("timestamp_ntz")
        rows = events.filter(F.col("quarter") == q)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for e in MILESTONE_DATES:
            c = F.col(e)
            aggs += [F.count(F.when(c.isNull(), True)).alias(f"{e}|nulls"),
                     F.count(F.when(c < earliest, True)).alias(f"{e}|too_early"),
                     F.count(F.when(c > end, True)).alias(f"{e}|too_late"),
                     F.count(F.when((c >= earliest) & (c <= end), True)).alias(f"{e}|valid")]
        wide = rows.agg(*aggs)
        stacked = ", ".join(
            f"'{e}', `{e}|nulls`, `{e}|too_early`, `{e}|too_late`, `{e}|valid`" for e in MILESTONE_DATES)
        parts.append(wide.selectExpr(
            f"'{q}' AS quarter", "rows",
            f"stack({len(MILESTONE_DATES)}, {stacked}) AS (column, nulls, too_early, too_late, valid)"))
    return _union_all(parts).select("quarter", "column", "rows", "nulls", "too_early", "too_late", "valid")
