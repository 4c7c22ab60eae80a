"""Column builders for the scalar rules of the feature recipe.

Every function returns a ``Column`` made of built-in expressions, so it runs
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Sex and tier texts and the codes the model uses for them; any other text is null.
SEX_CODES = {"男性": 1, "女性": 0}
TIER_CODES = {"普通客户": 0, "黄金": 1, "白金": 2, "钻石": 3}

# Right-closed age bands: (0,17] -> 1, (17,29] -> 2, (29,39] -> 3, (39,49] -> 4, (49,59] -> 5, (59,100] -> 6.
AGE_BAND_EDGES = (0, 17, 29, 39, 49, 59, 100)

# Milestone dates before this day are entry errors.
EARLIEST_VALID_DATE = dt.datetime(2015, 3, 28)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_of_month(month: Column | str, pivot: int = 6) -> Column:
    """Consecutive period of a calendar month in a span starting after ``pivot``.

    With the default pivot a July-to-June span maps 7..12 to themselves and
    1..6 to 13..18, so windows can cross New Year.
    """
    m = _col(month)
    return F.when(m > pivot, m).otherwise(m + 12)


def null_propagating_sum(*cols: Column | str) -> Column:
    """Sum of columns that is null as soon as one term is null."""
    total = _col(cols[0])
    for c in cols[1:]:
        total = total + _col(c)
    return total


def total_assets() -> Column:
    return null_propagating_sum("X1", "X2", "X3", "X4", "X5", "X6", "X8")


def liquid_assets() -> Column:
    return null_propagating_sum("X3", "X4", "X5")


def turnover() -> Column:
    return F.col("B3") + F.col("B5")


def net_inflow() -> Column:
    return F.col("B3") - F.col("B5")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient that is null when the denominator is zero or null (never infinite)."""
    return F.try_divide(_col(numerator), _col(denominator))


def debt_ratio(debt: Column | str = "X7", assets: Column | str = "total_assets") -> Column:
    return safe_ratio(debt, _col(assets) + _col(debt))


def smoothed_ratio(numerator: Column | str, denominator: Column | str, eps: float = 0.0001) -> Column:
    """``numerator / (denominator + eps)``, null only when an input is null."""
    return _col(numerator) / (_col(denominator) + F.lit(eps))


def whole_days_until(ts: Column | str, end: dt.datetime) -> Column:
    """Whole days from ``ts`` to ``end``, rounded down on the exact elapsed time.

    18:00 on the day before ``end`` gives 0 and 06:00 on ``end`` gives -1.
    """
    elapsed = F.timestamp_diff("MICROSECOND", _col(ts), F.lit(end).cast("timestamp_ntz"))
    return F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("bigint")


def valid_between(ts: Column | str, low: dt.datetime, high: dt.datetime) -> Column:
    """The timestamp when ``low <= ts <= high``, else null."""
    c = _col(ts)
    lo = F.lit(low).cast("timestamp_ntz")
    hi = F.lit(high).cast("timestamp_ntz")
    return F.when((c >= lo) & (c <= hi), c)


def age_band(age: Column | str) -> Column:
    """Right-closed age band 1..6; ages outside (0, 100] or null give null."""
    a = _col(age)
    expr = None
    for band, (low, high) in enumerate(zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:]), start=1):
        cond = (a > low) & (a <= high)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.cast("int")


def code_of(text: Column | str, codes: dict[str, int]) -> Column:
    """Exact-match lookup of a text in a small code table; other texts give null."""
    pairs = []
    for key, value in codes.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(text)).cast("int")


def sex_code(text: Column | str = "I1") -> Column:
    return code_of(text, SEX_CODES)


def tier_code(text: Column | str = "I3") -> Column:
    return code_of(text, TIER_CODES)


def argmax_class(probabilities: Column | str) -> Column:
    """Index of the largest entry of an array of class scores, the lowest on ties."""
    p = _col(probabilities)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")
