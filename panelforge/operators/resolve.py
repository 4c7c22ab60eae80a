"""Resolution of restated snapshot deliveries into one current row per key.

A feed delivers rows for ``(cust_no, month)``; a later ``loaded_at`` restates
an earlier one. The resolved panel keeps, per key, the row with the greatest
``loaded_at``. Exact copies count once. When different rows share the greatest
``loaded_at`` nobody can say which is current, so the key is dropped (and,
in the ingest job, quarantined).

The rule is one aggregation on the key. Spark runs it as a partial
aggregation before the shuffle, so a key holding a large share of all rows
(such as a placeholder account) reaches the reducer as one row per map task
and never as one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _newest_first(version: str, dtype: T.DataType) -> Column:
    """A sort key whose order is exactly the reverse of the version column's own order, nulls included."""
    c = F.col(version)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), c.cast("timestamp_ntz"))
    return F.struct(F.col(version).isNull().alias("missing"), (-c).alias("v"))


def _newest_extremes(df: DataFrame, key: tuple[str, ...], version: str) -> DataFrame:
    """Per key, the greatest and the least row among those at the greatest version, as ``_top`` and ``_low``.

    They are the same row exactly when all those rows are copies of one.
    """
    row = F.struct(*[c for c in df.columns if c not in key])
    keyed = df.dropna(subset=list(key))
    top = F.max(F.struct(F.col(version).alias("version"), row.alias("row")))
    low = F.min(F.struct(_newest_first(version, df.schema[version].dataType).alias("version"), row.alias("row")))
    return keyed.groupBy(*key).agg(top.alias("_top"), low.alias("_low")).select(
        *key, F.col("_top.row").alias("_top"), F.col("_low.row").alias("_low"))


def resolve_snapshots(df: DataFrame, key: tuple[str, ...] = ("cust_no", "month"), version: str = "loaded_at") -> DataFrame:
    """One current row per key: the greatest ``version`` wins, ties of different rows drop the key.

    Rows with a null in a key column are dropped. Columns come back in input order.
    """
    resolved = _newest_extremes(df, key, version).filter(F.col("_top") == F.col("_low"))
    return resolved.select(*[c if c in key else F.col("_top")[c].alias(c) for c in df.columns])


def newest_candidates(df: DataFrame, key: tuple[str, ...] = ("cust_no", "month"), version: str = "loaded_at") -> DataFrame:
    """What later deliveries need to know of each key: its newest row, or two different ones where rows tie.

    However many rows tie, two of them show that they do, so a key never takes
    more than two rows, and resolving the candidates resolves the key.
    """
    both = F.explode(F.array_distinct(F.array("_top", "_low"))).alias("_row")
    return (_newest_extremes(df, key, version).select(*key, both)
            .select(*[c if c in key else F.col("_row")[c].alias(c) for c in df.columns]))
