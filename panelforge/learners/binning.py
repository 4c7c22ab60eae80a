"""Quantile binning of model inputs for histogram tree learners.

Borders are approximate percentiles of each input over the training rows,
found in ONE aggregation pass for all inputs (``percentile_approx`` keeps a
bounded sketch per column). MLlib's multi-column ``Bucketizer`` then maps
each value to its bin in the JVM. Bin 0 holds missing values, so "missing"
sorts below every value and a tree can send it either way.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = tuple(round(j / 100, 2) for j in range(1, 100))
SKETCH_ACCURACY = 1000


def percentile_table(df: DataFrame, columns: list[str], percentiles=PERCENTILES) -> DataFrame:
    """One row per (feature, q): an approximate q-quantile of the column's non-null values.

    The allowed rank error is ``n / SKETCH_ACCURACY``. Columns without a
    non-null value give null.
    """
    qs = F.array(*[F.lit(float(q)) for q in percentiles])
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, SKETCH_ACCURACY).alias(c)
                    for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stacked}) AS (feature, _values)")
    return long.select(
        "feature",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_i", "_qv"),
    ).select("feature", F.col("_qv.q").alias("q"), F.col("_qv.value").alias("value"))


def bin_borders(df: DataFrame, columns: list[str], percentiles=PERCENTILES) -> dict[str, list[float]]:
    """Distinct, increasing borders per column (a few hundred numbers: model parameters)."""
    rows = percentile_table(df, columns, percentiles).collect()
    borders: dict[str, set[float]] = {c: set() for c in columns}
    for r in rows:
        if r["value"] is not None and not math.isnan(r["value"]):
            borders[r["feature"]].add(float(r["value"]))
    return {c: sorted(v) for c, v in borders.items()}


def bucketizer(columns: list[str], borders: dict[str, list[float]]) -> Bucketizer:
    """A Bucketizer whose bucket i covers [border_{i-1}, border_i); nulls stay null."""
    splits = []
    for c in columns:
        inner = borders.get(c) or [0.0]
        splits.append([-math.inf, *inner, math.inf])
    return Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"_bin_{i}" for i in range(len(columns))],
                      handleInvalid="keep")


def with_bins(df: DataFrame, columns: list[str], borders: dict[str, list[float]], out: str = "bins") -> DataFrame:
    """Adds ``out``: an int array with one bin per column, 0 for missing, 1.. for values."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in columns})
    binned = bucketizer(columns, borders).transform(cast)
    bins = F.array(*[F.coalesce((F.col(f"_bin_{i}") + 1).cast("int"), F.lit(0)) for i in range(len(columns))])
    return binned.withColumn(out, bins).drop(*[f"_bin_{i}" for i in range(len(columns))])
