"""Exact, seeded stratified splits and folds that never put a class in one task.

Ranking rows within a class with ``Window.partitionBy(label)`` would send a
whole class to one task. Instead each row gets a seeded hash; rows are grouped
by (class, high bits of the hash), the groups are counted, and the running
offset of each group inside its class comes from that small count table. A
``row_number`` inside each group plus the group's offset gives the row's exact
rank in its class, with groups spread over all tasks.

The hash is the first 15 hex digits of ``md5("{salt}:{key}")``, an integer
that any SQL engine with ``md5`` computes identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
RANK_BUCKETS = 1024


def seeded_hash(key: str, salt: str) -> F.Column:
    """A 60-bit integer from ``md5(salt:key)``, uniform and fixed by the salt."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stratified_rank(df: DataFrame, label: str, key: str, salt: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``_rank`` (0-based order of the row within its class) and ``_class_n``.

    The order is by seeded hash, then key, so it is a function of the key,
    the class and the salt alone, whatever the row order or partitioning.
    """
    shift = HASH_BITS - (buckets - 1).bit_length()
    hashed = df.withColumns({"_h": seeded_hash(key, salt)}).withColumn("_bucket", F.shiftright("_h", shift))
    counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    # The count table has at most (classes x buckets) rows; the window over it is small.
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label, "_bucket",
        F.coalesce(F.sum("_bucket_n").over(w), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy(label)).alias("_class_n"),
    )
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = (hashed.join(F.broadcast(offsets), [label, "_bucket"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1))
    return ranked.drop("_h", "_bucket", "_offset")


def three_way_split(df: DataFrame, label: str, key: str, seed: int,
                    outer: float = 0.7, inner: float = 0.7) -> DataFrame:
    """Adds ``split`` in train / valid / test, exactly stratified by class.

    Per class of n rows: test gets ``n - floor(outer*n)``; of the remaining
    ``r = floor(outer*n)``, train gets ``floor(inner*r)`` and valid the rest.
    """
    ranked = stratified_rank(df, label, key, f"{seed}:split")
    n = F.col("_class_n")
    r = F.floor(n * F.lit(int(outer * 10)) / F.lit(10))
    n_test = n - r
    n_train = F.floor(r * F.lit(int(inner * 10)) / F.lit(10))
    rank = F.col("_rank")
    split = (F.when(rank < n_test, F.lit("test"))
             .when(rank < n_test + n_train, F.lit("train"))
             .otherwise(F.lit("valid")))
    return ranked.withColumn("split", split).drop("_rank", "_class_n")


def stratified_folds(df: DataFrame, label: str, key: str, seed: int, folds: int = 5) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; within a class fold sizes differ by at most one."""
    ranked = stratified_rank(df, label, key, f"{seed}:fold")
    fold = F.floor(F.col("_rank") * F.lit(folds) / F.col("_class_n")).cast("int")
    return ranked.withColumn("fold", fold).drop("_rank", "_class_n")
