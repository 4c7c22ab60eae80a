"""Classification metrics as grouped aggregations.

Cohen's kappa needs only the confusion-matrix margins, so it is two small
aggregations over the scored rows whatever their number; nothing but one
result row reaches the driver. MLlib has no kappa evaluator, hence this one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS_PROB = 1e-15
_DEC = "decimal(38,0)"


def cohen_kappa(df: DataFrame, truth: str, pred: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(n, agree, kappa)`` of unweighted Cohen's kappa of ``pred`` against ``truth``, or one per group of ``by``.

    ``kappa = (n * agree - S) / (n * n - S)``, with ``S`` the sum over classes of
    the product of the two margins; null when the denominator is 0 (one class only).
    Each row counts once in its true class's row margin and once in its predicted
    class's column margin, so one explode and two aggregations give every term.
    """
    t, p = F.col(truth), F.col(pred)
    entries = df.select(*by, F.explode(F.array(
        F.struct(t.cast("long").alias("k"), F.lit(1).alias("r"), F.lit(0).alias("c"),
                 (t == p).cast("int").alias("a")),
        F.struct(p.cast("long").alias("k"), F.lit(0).alias("r"), F.lit(1).alias("c"), F.lit(0).alias("a")),
    )).alias("e")).select(*by, "e.*")
    per_class = entries.groupBy(*by, "k").agg(F.sum("r").alias("r"), F.sum("c").alias("c"), F.sum("a").alias("a"))
    totals = per_class.groupBy(*by).agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("agree"),
        F.coalesce(F.sum(F.col("r").cast(_DEC) * F.col("c").cast(_DEC)), F.lit(0).cast(_DEC)).alias("_s"),
    )
    n = F.col("n").cast(_DEC)
    numerator = n * F.col("agree").cast(_DEC) - F.col("_s")
    denominator = n * n - F.col("_s")
    return totals.select(*by, "n", "agree",
                         F.try_divide(numerator.cast("double"),
                                      F.when(denominator != 0, denominator.cast("double"))).alias("kappa"))


def kappa_from_confusion(confusion: np.ndarray) -> float | None:
    """Kappa of a small K x K confusion matrix (rows truth, columns prediction)."""
    m = np.asarray(confusion, dtype=np.float64)
    n = m.sum()
    s = float((m.sum(axis=1) * m.sum(axis=0)).sum())
    denominator = n * n - s
    if denominator == 0:
        return None
    return float((n * np.trace(m) - s) / denominator)


def true_class_probability(probabilities: Column | str, label: Column | str) -> Column:
    """The probability a row's score array gives its true class (label is a 0-based index)."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    y = F.col(label) if isinstance(label, str) else label
    return F.element_at(p, (y + 1).cast("int"))


def log_loss_term(probabilities: Column | str, label: Column | str) -> Column:
    """``-ln(max(p_true, 1e-15))`` per row; its mean is the multiclass log-loss."""
    return -F.log(F.greatest(true_class_probability(probabilities, label), F.lit(EPS_PROB)))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """``(label, weight)`` with ``weight = N / (K * n_label)`` over the rows of ``df``.

    The result has one row per class, so it is safe to broadcast back.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    n_all = counts.select(F.sum("_n")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(label, (n_all / (k * F.col("_n"))).alias("weight"))
