"""Operators on entity x period panels.

A panel has one row per entity and period. Features are taken relative to
the panel's latest period M, which belongs to the whole table, not to the
entity. Each block of features is compiled to ONE grouped aggregation over
the key, with conditional aggregates on ``offset = M - period``, instead of
one aggregation and one join per statistic. M itself is an uncorrelated
scalar subquery, so the whole block stays a single lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET = "_offset"


def roster_set(rosters: DataFrame, quarter: str, key: str = "cust_no") -> DataFrame:
    """The distinct keys on one quarter's roster."""
    return rosters.filter(F.col("quarter") == quarter).select(key).distinct()


def roster_filter(df: DataFrame, rosters: DataFrame, quarter: str, key: str = "cust_no") -> DataFrame:
    """Rows of ``df`` whose key is on the quarter's roster.

    A left semi join: repeated roster rows never multiply rows, and keys match exactly.
    """
    on_roster = rosters.filter(F.col("quarter") == quarter).select(key)
    return df.join(on_roster, key, "left_semi")


def latest_period(panel: DataFrame, period: str = "period") -> Column:
    """The panel's latest period M as a scalar subquery (null for an empty panel)."""
    return panel.select(F.max(period)).scalar()


def with_offset(panel: DataFrame, period: str = "period", latest: Column | None = None) -> DataFrame:
    """Adds ``offset = M - period``; offset 0 is the latest period."""
    m = latest_period(panel, period) if latest is None else latest
    return panel.withColumn(OFFSET, m - F.col(period))


def at(value: Column | str, offset: int) -> Column:
    """Aggregate: the value at period M - offset (null when that row is absent).

    The panel must be unique on (key, period), so at most one row matches.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col(OFFSET) == offset, v))


def present_at(offset: int) -> Column:
    """Aggregate: whether the entity has a row at period M - offset."""
    return F.bool_or(F.col(OFFSET) == offset)


def change_to(value: Column | str, offset: int) -> Column:
    """Aggregate: v(M) - v(M - offset); never bridges a gap to another period."""
    return at(value, 0) - at(value, offset)


def within(value: Column | str, span: int | None) -> Column:
    """The value on rows of periods M - span .. M (all rows when ``span`` is None)."""
    v = F.col(value) if isinstance(value, str) else value
    return v if span is None else F.when(F.col(OFFSET) <= span, v)


def total(value: Column | str, span: int | None = None) -> Column:
    """Aggregate: sum of the non-null values in the window, 0 when there are none."""
    return F.coalesce(F.sum(within(value, span)), F.lit(0))


def spread_stats(value: Column | str, name: str, span: int | None, stats: tuple[str, ...]) -> list[Column]:
    """Aggregates named ``{name}_{stat}`` over the window: sum, mean, max, min, std (sample)."""
    makers = {
        "sum": lambda c: total(c, span),
        "mean": lambda c: F.avg(within(c, span)),
        "max": lambda c: F.max(within(c, span)),
        "min": lambda c: F.min(within(c, span)),
        "std": lambda c: F.stddev_samp(within(c, span)),
    }
    return [makers[s](value).alias(f"{name}_{s}") for s in stats]


def consecutive_steps(
    panel: DataFrame,
    measures: tuple[str, ...],
    span: int,
    key: str = "cust_no",
    period: str = "period",
    gate: str | None = None,
    suffix: str = "_step",
) -> DataFrame:
    """Adds, per measure, the change from the entity's previous present row within M - span .. M.

    Gaps are bridged (periods M-2 and M alone give one step); the first row in
    the window has no step. With ``gate``, a step counts only where the step
    of that measure is non-null. Needs the ``offset`` column.
    """
    w = Window.partitionBy(key).orderBy(period)
    in_window = (F.col(OFFSET) <= span) & (F.lag(OFFSET).over(w) <= span)
    steps = {m: F.when(in_window, F.col(m) - F.lag(m).over(w)) for m in measures}
    if gate is not None:
        open_gate = steps[gate].isNotNull()
        steps = {m: F.when(open_gate, s) for m, s in steps.items()}
    return panel.withColumns({f"{m}{suffix}": s for m, s in steps.items()})
