"""Queries over the feature recipe: whole blocks and the single operators they are made of.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
seven input tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import columns as C
from panelforge.operators import panel as P
from panelforge.plans import features as FE
from panelforge.plans.runs import QUARTER_END_DAY, SCORING, TRAINING
from panelforge.sources.stored import stored_for_run
from panelforge.sources.tables import ASSET_FEED, BEHAVIOUR_FEED, DEPOSIT_FEED, FEEDS

KEY = FE.KEY


# Snapshot resolution and per-row measures -----------------------------------

def asset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and liquid assets per customer and month of the resolved asset panel."""
    panel = FE.resolved_feed(FE.Tables(spark, tables_dir), ASSET_FEED)
    return panel.select(KEY, "month", C.total_assets().alias("total_assets"),
                        C.liquid_assets().alias("liquid_assets"), "X7")


def flow_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and net inflow per customer and month of the resolved behaviour panel."""
    panel = FE.resolved_feed(FE.Tables(spark, tables_dir), BEHAVIOUR_FEED)
    return panel.select(KEY, "month", C.turnover().alias("turnover"), C.net_inflow().alias("net_inflow"))


def period_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month of the asset feed, its consecutive period and its raw row count."""
    raw = FE.Tables(spark, tables_dir).asset_snapshots
    return (raw.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
            .select("month", C.period_of_month("month").alias("period"), "rows"))


def roster_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved asset rows of the training months for customers on the Q4 roster."""
    return FE.run_panel(FE.Tables(spark, tables_dir), ASSET_FEED, TRAINING)


def latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest period M of each feed after the roster filter, for both runs."""
    tables = FE.Tables(spark, tables_dir)
    parts = []
    for run in (TRAINING, SCORING):
        for feed in FEEDS:
            panel = FE.run_panel(tables, feed, run)
            parts.append(panel.agg(F.max("period").cast("int").alias("M"))
                         .select(F.lit(run.name).alias("run"), F.lit(feed.name).alias("feed"), "M"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Whole blocks of the training run ---------------------------------------------

def asset_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 37 asset features of the training run (Q4 roster, July to December)."""
    return FE.asset_block(FE.run_panel(FE.Tables(spark, tables_dir), ASSET_FEED, TRAINING))


def deposit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 deposit features of the training run."""
    return FE.deposit_block(FE.run_panel(FE.Tables(spark, tables_dir), DEPOSIT_FEED, TRAINING))


def behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 46 activity features of the training run."""
    panel = FE.run_panel(FE.Tables(spark, tables_dir), BEHAVIOUR_FEED, TRAINING)
    return FE.behaviour_block(panel, TRAINING.end_day)


def milestone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each valid Q4 milestone to the cut-off, for customers on the Q4 roster."""
    tables = FE.Tables(spark, tables_dir)
    events = FE.quarter_extract(tables.life_events, tables.quarter_rosters, TRAINING.roster_quarter)
    return FE.milestone_block(events, TRAINING.end_day)


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded Q4 profile of each customer on the Q4 roster."""
    tables = FE.Tables(spark, tables_dir)
    return FE.profile_block(FE.quarter_extract(tables.customer_profiles, tables.quarter_rosters,
                                               TRAINING.roster_quarter))


def previous_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last quarter's class of each Q4-rostered customer, 2 when there is none."""
    return FE.previous_label(FE.Tables(spark, tables_dir), TRAINING)


def attach_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Q4 target of each rostered customer with a Q4 profile row (null when unlabelled)."""
    tables = FE.Tables(spark, tables_dir)
    profiles = FE.quarter_extract(tables.customer_profiles, tables.quarter_rosters, "Q4").select(KEY)
    labels = FE.quarter_labels(tables.quarter_labels, "Q4")
    return profiles.join(labels, KEY, "left").select(KEY, F.col("label").cast("int"))


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature table: 110 features and the Q4 target per customer."""
    return FE.feature_table(spark, tables_dir, TRAINING)


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring feature table: 110 features per Q1-rostered customer, no target."""
    return FE.feature_table(spark, tables_dir, SCORING)


# Single operators on the scoring run (October to March, across New Year) -------

def _scoring_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = FE.run_panel(FE.Tables(spark, tables_dir), ASSET_FEED, SCORING)
    return P.with_offset(FE.asset_measures(panel))


def _scoring_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = FE.run_panel(FE.Tables(spark, tables_dir), BEHAVIOUR_FEED, SCORING)
    return P.with_offset(panel.withColumns({"turnover": C.turnover(), "net_inflow": C.net_inflow()}))


def _latest_rows(grouped_aggs: list, panel: DataFrame) -> DataFrame:
    return panel.groupBy(KEY).agg(P.present_at(0).alias("_at_m"), *grouped_aggs).filter("_at_m").drop("_at_m")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit values at the feed's latest period of the scoring run."""
    panel = P.with_offset(FE.run_panel(FE.Tables(spark, tables_dir), DEPOSIT_FEED, SCORING))
    return _latest_rows([P.at("C1", 0).alias("C1"), P.at("C2", 0).alias("C2")], panel)


def _asset_change(spark: SparkSession, tables_dir: str, name: str, offset: int) -> DataFrame:
    panel = _scoring_assets(spark, tables_dir)
    return _latest_rows([P.change_to(m, offset).alias(f"{m}_{name}") for m in FE.ASSET_MEASURES], panel)


def last_two_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v(M) - v(M-1) of total assets, debt and liquid assets in the scoring run."""
    return _asset_change(spark, tables_dir, "last_two_diff", 1)


def start_end_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v(M) - v(M-2) of total assets, debt and liquid assets in the scoring run."""
    return _asset_change(spark, tables_dir, "start_end_diff", 2)


def quarter_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v(M) - v(M-3) of total assets, debt and liquid assets in the scoring run."""
    return _asset_change(spark, tables_dir, "quarter_diff", 3)


def consecutive_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of the last quarter, the change from the previous present row (gaps bridged)."""
    panel = P.consecutive_steps(_scoring_assets(spark, tables_dir), FE.ASSET_MEASURES, FE.QUARTER_SPAN)
    return (panel.filter(F.col(P.OFFSET) <= FE.QUARTER_SPAN)
            .select(KEY, "period", *[f"{m}_step" for m in FE.ASSET_MEASURES]))


def step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max, min and spread of the ungated debt steps in the scoring run."""
    panel = P.consecutive_steps(_scoring_assets(spark, tables_dir), ("X7",), FE.QUARTER_SPAN)
    return _latest_rows(P.spread_stats("X7_step", "X7_consist_diff", None, ("mean", "max", "min", "std")), panel)


def quarter_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min, mean and spread of the asset measures over M-2..M of the scoring run."""
    panel = _scoring_assets(spark, tables_dir).filter(F.col(P.OFFSET) <= FE.QUARTER_SPAN)
    aggs = []
    for stat in ("max", "min", "mean", "std"):
        for m in FE.ASSET_MEASURES:
            aggs += P.spread_stats(m, m, None, (stat,))
    return panel.groupBy(KEY).agg(*aggs)


def quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter sums and means of the activity measures over M-2..M of the scoring run."""
    panel = _scoring_behaviour(spark, tables_dir).filter(F.col(P.OFFSET) <= FE.QUARTER_SPAN)
    aggs = []
    for m in FE.FLOW_MEASURES:
        aggs += P.spread_stats(m, m, None, ("sum", "mean"))
    return panel.groupBy(KEY).agg(*aggs)


def half_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, mean, max, min and spread of the activity measures over all loaded periods."""
    panel = _scoring_behaviour(spark, tables_dir)
    aggs = []
    for m in FE.FLOW_MEASURES:
        aggs += P.spread_stats(m, f"{m}_6m", None, ("sum", "mean", "max", "min", "std"))
    return panel.groupBy(KEY).agg(*aggs)


def debt_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt over total assets plus debt at the latest period of the scoring run."""
    panel = _scoring_assets(spark, tables_dir)
    out = _latest_rows([P.at("total_assets", 0).alias("total_assets"), P.at("X7", 0).alias("X7")], panel)
    return out.withColumn("debt_ratio", C.debt_ratio("X7", "total_assets"))


def smoothed_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarterly activity count relative to quarter logins, smoothed against zero."""
    panel = _scoring_behaviour(spark, tables_dir)
    out = _latest_rows([P.at("B7", 0).alias("B7"), P.total("B1", FE.QUARTER_SPAN).alias("B1_sum")], panel)
    return out.withColumn("CTR", C.smoothed_ratio("B7", "B1_sum"))


def period_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B7 at M next to B7 at M-3 of the same customer, by a left self join on the key."""
    panel = _scoring_behaviour(spark, tables_dir)
    current = panel.filter(F.col(P.OFFSET) == 0).select(KEY, "B7")
    previous = panel.filter(F.col(P.OFFSET) == 3).select(KEY, F.col("B7").alias("B7_pre_q"))
    return (current.join(previous, KEY, "left")
            .select(KEY, "B7", "B7_pre_q", (F.col("B7") - F.col("B7_pre_q")).alias("B7_q_diff")))


def transaction_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from the last transaction at M to the scoring cut-off."""
    panel = _scoring_behaviour(spark, tables_dir)
    out = _latest_rows([P.at("B6", 0).alias("last_txn")], panel)
    return out.withColumn("B6_days", C.whole_days_until("last_txn", SCORING.end_day))


# Entity extracts of every quarter ---------------------------------------------

def _quarter_cutoff() -> F.Column:
    mapping = []
    for q, day in QUARTER_END_DAY.items():
        mapping += [F.lit(q), F.lit(day).cast("timestamp_ntz")]
    return F.create_map(*mapping)[F.col("quarter")]


def milestone_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each valid milestone to its own quarter's cut-off, for every extract row."""
    events = FE.Tables(spark, tables_dir).life_events.dropDuplicates([KEY, "quarter"])
    out = events.withColumn("_end", _quarter_cutoff())
    cols = []
    for e in FE.MILESTONE_DATES:
        valid = C.valid_between(e, C.EARLIEST_VALID_DATE, F.col("_end"))
        elapsed = F.timestamp_diff("MICROSECOND", valid, F.col("_end"))
        cols.append(F.floor(elapsed / F.lit(C.MICROS_PER_DAY)).cast("bigint").alias(f"{e}_diff"))
    return out.select(KEY, "quarter", *cols)


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age band of every profile row."""
    profiles = FE.Tables(spark, tables_dir).customer_profiles.dropDuplicates([KEY, "quarter"])
    return profiles.select(KEY, "quarter", F.col("I2").alias("age"), C.age_band("I2").alias("age_band"))


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw sex and tier text, how often it occurs and the code it maps to."""
    profiles = FE.Tables(spark, tables_dir).customer_profiles
    sex = (profiles.groupBy(F.col("I1").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit("I1").alias("field"), "raw", "rows", C.sex_code("raw").alias("code")))
    tier = (profiles.groupBy(F.col("I3").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("I3").alias("field"), "raw", "rows", C.tier_code("raw").alias("code")))
    return sex.unionByName(tier)


def block_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which blocks and label sources each training row had.

    Every block says which customers it has, and one grouping of these marks replaces a join per block.
    """
    tables = FE.Tables(spark, tables_dir)
    blocks = FE.feature_blocks(tables, TRAINING, keep=stored_for_run)
    labelled = F.col("label").isNotNull()
    sources = {f"has_{name}": blocks[name] for name in ("behaviour", "deposit", "asset", "profile")} | {
        "has_prev_label": FE.quarter_labels(tables.quarter_labels, TRAINING.history_quarter).filter(labelled),
        "has_label": blocks["target"].filter(labelled)}
    # Stored one by one, since Spark may otherwise work on all blocks in the same tasks.
    marks = reduce(DataFrame.unionByName, [stored_for_run(rows.select(KEY, F.lit(name).alias("mark")))
                                           for name, rows in {"row": blocks["milestone"], **sources}.items()])
    customers = marks.groupBy(KEY).agg(*[F.bool_or(F.col("mark") == name).alias(name) for name in ("row", *sources)])
    return customers.filter("row").select(KEY, *sources)
