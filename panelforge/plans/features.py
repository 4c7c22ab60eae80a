"""The quarterly feature recipe: five blocks joined into one wide row per customer.

Each snapshot block is one roster semi join, one snapshot resolution and one
grouped aggregation on ``cust_no``; the milestone and profile blocks are
projections. The blocks are left-joined onto the milestone rows, all on the
same key, so the joins reuse the blocks' hash partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import columns as C
from panelforge.operators import panel as P
from panelforge.operators.resolve import resolve_snapshots
from panelforge.plans.runs import Run
from panelforge.sources.stored import stored_for_run
from panelforge.sources.tables import (
    ASSET_FEED, BEHAVIOUR_FEED, DEPOSIT_FEED, MILESTONE_AMOUNTS, MILESTONE_DATES, Feed, read_table,
)

KEY = "cust_no"
ASSET_MEASURES = ("total_assets", "X7", "liquid_assets")
FLOW_MEASURES = ("turnover", "B1", "B2", "B4", "net_inflow")
SENTINEL_DAYS_COLUMNS = ("E4_diff", "E5_diff", "E16_diff", "E18_diff")
SENTINEL_DAYS = 99999
NO_HISTORY = 2
ABSENT_VALUES = {**dict.fromkeys(SENTINEL_DAYS_COLUMNS, SENTINEL_DAYS), "label_pre_q": NO_HISTORY}  # all others are null
PROFILE_PASSTHROUGH = ("I6", "I16", "I18", "I20")
QUARTER_SPAN = 2  # periods M-2 .. M form the latest quarter


class Tables:
    """Lazy access to the seven input tables of one folder.

    ``loaded_until`` leaves out later deliveries of the feeds. ``only``, a table
    of customers, restricts the rosters and with them all features.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_until: dt.datetime | None = None, only: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.loaded_until = loaded_until
        self._read: dict[str, DataFrame] = {}
        if only is not None:
            self._read["quarter_rosters"] = read_table(spark, tables_dir, "quarter_rosters").join(only.select(KEY), KEY, "left_semi")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.tables_dir, name)
        return self._read[name]

    def feed(self, feed: Feed) -> DataFrame:
        rows = getattr(self, feed.table)
        return rows if self.loaded_until is None else rows.filter(F.col("loaded_at") <= F.lit(self.loaded_until).cast("timestamp_ntz"))


def resolved_feed(tables: Tables, feed: Feed) -> DataFrame:
    """The resolved feed over all months and keys, with its period."""
    resolved = resolve_snapshots(tables.feed(feed))
    cols = resolved.columns
    return resolved.select(KEY, "month", C.period_of_month("month").alias("period"),
                           *[c for c in cols if c not in (KEY, "month")])


def run_panel(tables: Tables, feed: Feed, run: Run) -> DataFrame:
    """Resolved rows of the run's months for customers on the run's roster.

    The roster semi join runs before resolution: both work per customer, so
    the order does not change the result, and the join drops off-roster keys
    (placeholder accounts included) before the resolution shuffle.
    """
    raw = tables.feed(feed).filter(F.col("month").isin(*run.months))
    on_roster = P.roster_filter(raw, tables.quarter_rosters, run.roster_quarter)
    resolved = resolve_snapshots(on_roster)
    return resolved.select(KEY, C.period_of_month("month").alias("period"), *feed.values)


# Asset block ------------------------------------------------------------------

def asset_measures(panel: DataFrame) -> DataFrame:
    return panel.select(KEY, "period", C.total_assets().alias("total_assets"), "X7",
                        C.liquid_assets().alias("liquid_assets"))


ASSET_COLUMNS = (
    ["total_assets", "X7", "liquid_assets", "debt_ratio"]
    + [f"{m}_last_two_diff" for m in ASSET_MEASURES]
    + [f"{m}_start_end_diff" for m in ASSET_MEASURES]
    + [f"{m}_{s}" for s in ("max", "min", "mean", "std") for m in ASSET_MEASURES]
    + [f"{m}_quarter_diff" for m in ASSET_MEASURES]
    + [f"{m}_consist_diff_{s}" for m in ASSET_MEASURES for s in ("mean", "max", "min", "std")]
)


def asset_block(panel: DataFrame, gate: str | None = "liquid_assets", latest: F.Column | None = None) -> DataFrame:
    """37 asset features per customer with a row at the panel's latest period.

    ``gate`` keeps the recipe's rule that a month-to-month step of any measure
    counts only when the liquid-asset step is defined; None counts every step.
    ``latest`` is the latest period of the whole feed, where the panel holds
    only some of its customers.
    """
    p = P.with_offset(asset_measures(panel), latest=latest)
    p = P.consecutive_steps(p, ASSET_MEASURES, QUARTER_SPAN, gate=gate)
    aggs = [P.present_at(0).alias("_at_m")]
    aggs += [P.at(m, 0).alias(m) for m in ASSET_MEASURES]
    aggs += [P.change_to(m, 1).alias(f"{m}_last_two_diff") for m in ASSET_MEASURES]
    aggs += [P.change_to(m, 2).alias(f"{m}_start_end_diff") for m in ASSET_MEASURES]
    aggs += [P.change_to(m, 3).alias(f"{m}_quarter_diff") for m in ASSET_MEASURES]
    for stat in ("max", "min", "mean", "std"):
        for m in ASSET_MEASURES:
            aggs += P.spread_stats(m, m, QUARTER_SPAN, (stat,))
    for m in ASSET_MEASURES:
        aggs += P.spread_stats(f"{m}_step", f"{m}_consist_diff", None, ("mean", "max", "min", "std"))
    out = (p.groupBy(KEY).agg(*aggs)
           .filter("_at_m")
           .withColumn("debt_ratio", C.debt_ratio("X7", "total_assets")))
    return out.select(KEY, *ASSET_COLUMNS)


# Deposit block ----------------------------------------------------------------

DEPOSIT_COLUMNS = ["C1", "C2", "C1_last_two_diff", "C2_last_two_diff", "C1_start_end_diff",
                   "C2_start_end_diff", "C1_quarter_diff", "C2_quarter_diff"]


def deposit_block(panel: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Deposit balance and product count at M and their 1, 2 and 3 period changes."""
    p = P.with_offset(panel, latest=latest)
    aggs = [P.present_at(0).alias("_at_m"), P.at("C1", 0).alias("C1"), P.at("C2", 0).alias("C2")]
    for name, offset in (("last_two", 1), ("start_end", 2), ("quarter", 3)):
        aggs += [P.change_to(v, offset).alias(f"{v}_{name}_diff") for v in ("C1", "C2")]
    return p.groupBy(KEY).agg(*aggs).filter("_at_m").select(KEY, *DEPOSIT_COLUMNS)


# Behaviour block --------------------------------------------------------------

BEHAVIOUR_COLUMNS = (
    ["B6", "B7_q_diff", "B1", "B2", "B3", "B4", "B5", "B7", "turnover", "net_inflow"]
    + [f"{m}_{s}" for m in FLOW_MEASURES for s in ("sum", "mean")]
    + [f"{m}_6m_{s}" for m in FLOW_MEASURES for s in ("sum", "mean", "max", "min", "std")]
    + ["CTR"]
)


def behaviour_block(panel: DataFrame, end_day: dt.datetime, latest: F.Column | None = None) -> DataFrame:
    """46 activity features per customer with a row at the panel's latest period.

    Quarter statistics cover M-2..M; the ``6m`` statistics cover every loaded period.
    """
    p = P.with_offset(panel.withColumns({"turnover": C.turnover(), "net_inflow": C.net_inflow()}), latest=latest)
    aggs = [P.present_at(0).alias("_at_m"), P.at("B6", 0).alias("_last_txn"),
            P.change_to("B7", 3).alias("B7_q_diff")]
    aggs += [P.at(c, 0).alias(c) for c in ("B1", "B2", "B3", "B4", "B5", "B7", "turnover", "net_inflow")]
    for m in FLOW_MEASURES:
        aggs += P.spread_stats(m, m, QUARTER_SPAN, ("sum", "mean"))
    for m in FLOW_MEASURES:
        aggs += P.spread_stats(m, f"{m}_6m", None, ("sum", "mean", "max", "min", "std"))
    out = (p.groupBy(KEY).agg(*aggs).filter("_at_m")
           .withColumns({"B6": C.whole_days_until("_last_txn", end_day),
                         "CTR": C.smoothed_ratio("B7", "B1_sum")}))
    return out.select(KEY, *BEHAVIOUR_COLUMNS)


# Milestone and profile blocks -------------------------------------------------

MILESTONE_COLUMNS = list(MILESTONE_AMOUNTS) + [f"{e}_diff" for e in MILESTONE_DATES]


def quarter_extract(extract: DataFrame, rosters: DataFrame | None, quarter: str) -> DataFrame:
    """One row per customer of a quarterly extract, optionally restricted to the quarter's roster.

    Rows that agree on customer and quarter are copies, so one per key is kept.
    """
    rows = extract.filter(F.col("quarter") == quarter)
    if rosters is not None:
        rows = P.roster_filter(rows, rosters, quarter)
    return rows.dropDuplicates([KEY])


def milestone_days(end_day: dt.datetime | F.Column) -> dict[str, F.Column]:
    """Whole days from each valid milestone date to the cut-off; invalid dates give null."""
    out = {}
    for e in MILESTONE_DATES:
        valid = C.valid_between(e, C.EARLIEST_VALID_DATE, end_day)
        out[f"{e}_diff"] = C.whole_days_until(valid, end_day)
    return out


def milestone_block(events: DataFrame, end_day: dt.datetime) -> DataFrame:
    return events.withColumns(milestone_days(end_day)).select(KEY, *MILESTONE_COLUMNS)


PROFILE_COLUMNS = ["I1", "I2", "I3", *PROFILE_PASSTHROUGH]


def profile_block(profiles: DataFrame) -> DataFrame:
    """Coded sex, age band and tier, and four codes passed through."""
    return profiles.select(
        KEY,
        C.sex_code("I1").alias("I1"),
        C.age_band("I2").alias("I2"),
        C.tier_code("I3").alias("I3"),
        *PROFILE_PASSTHROUGH,
    )


def quarter_labels(labels: DataFrame, quarter: str, rosters: DataFrame | None = None) -> DataFrame:
    """``(cust_no, label)`` of one quarter, one row per customer (label may be null)."""
    return quarter_extract(labels, rosters, quarter).select(KEY, "label")


def previous_label(tables: Tables, run: Run) -> DataFrame:
    """Last quarter's class for each rostered customer; 2 marks no history."""
    roster = P.roster_set(tables.quarter_rosters, run.roster_quarter)
    history = quarter_labels(tables.quarter_labels, run.history_quarter).withColumnRenamed("label", "label_pre_q")
    return (roster.join(history, KEY, "left")
            .select(KEY, F.coalesce("label_pre_q", F.lit(NO_HISTORY)).cast("int").alias("label_pre_q")))


# Assembly ----------------------------------------------------------------------

def feature_blocks(tables: Tables, run: Run, latest: dict[str, int] | None = None,
                   keep: Callable[[DataFrame], DataFrame] = lambda panel: panel) -> dict[str, DataFrame]:
    """The five blocks, the history label and, for a training run, the target.

    ``latest`` gives each feed's latest period where ``tables`` holds only some customers.
    ``keep`` may store the resolved panels, each of which is read twice: for its latest period and for its block.
    """
    rosters = tables.quarter_rosters
    panel = lambda feed: keep(run_panel(tables, feed, run))
    m = {name: F.lit(period) for name, period in (latest or {}).items()}
    blocks = {
        "milestone": milestone_block(quarter_extract(tables.life_events, rosters, run.roster_quarter), run.end_day),
        "behaviour": behaviour_block(panel(BEHAVIOUR_FEED), run.end_day, m.get("behaviour")),
        "deposit": deposit_block(panel(DEPOSIT_FEED), m.get("deposit")),
        "asset": asset_block(panel(ASSET_FEED), latest=m.get("asset")),
        "history": previous_label(tables, run),
        "profile": profile_block(quarter_extract(tables.customer_profiles, rosters, run.roster_quarter)),
    }
    if run.target_quarter is not None:
        blocks["target"] = quarter_labels(tables.quarter_labels, run.target_quarter, rosters)
    return blocks


FEATURE_COLUMNS = (MILESTONE_COLUMNS + BEHAVIOUR_COLUMNS + DEPOSIT_COLUMNS + ASSET_COLUMNS
                   + ["label_pre_q"] + PROFILE_COLUMNS)


def assemble(blocks: dict[str, DataFrame]) -> DataFrame:
    """Left-joins every block onto the milestone rows and fills the sentinels.

    The output rows are the milestone rows: a rostered customer without a
    milestone row has no row, and one missing from another block gets nulls.
    """
    table = blocks["milestone"]
    for name in ("behaviour", "deposit", "asset", "history", "profile", "target"):
        if name in blocks:
            table = table.join(blocks[name], KEY, "left")
    table = table.fillna(ABSENT_VALUES)
    label = ["label"] if "target" in blocks else []
    return table.select(KEY, *FEATURE_COLUMNS, *label)


def feature_table(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """The wide feature table of one run: 110 features, plus ``label`` for training."""
    return assemble(feature_blocks(Tables(spark, tables_dir), run))


def feature_table_in_steps(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """The same table, for large inputs: panels and blocks are stored for the run before they are joined.

    In one plan, a task sorts and groups its share of every feed at once and holds all of it in memory.
    """
    blocks = feature_blocks(Tables(spark, tables_dir), run, keep=stored_for_run)
    return assemble({name: stored_for_run(block) for name, block in blocks.items()})
