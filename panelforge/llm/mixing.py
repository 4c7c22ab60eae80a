"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a word budget by weight. A source whose share exceeds a few
times its own size is held there, and the others take up the excess. A source
whose target is larger than its size is first taken whole, once per complete
epoch; a part of it fills the rest. That part is an Efraimidis-Spirakis
sample: each document draws an exponential key scaled by its quality weight,
and documents are taken in key order until their sizes fill the budget.

The keys are cut into fixed buckets. Only bucket sums travel to find the bucket
where a source's budget ends, and only that bucket is sorted, so a source with
a third of all documents is no heavier for one task than any other. Keys are
hashes of ids, so a second run takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelforge.llm.common import documents, stored, words_of

MAX_EPOCHS = 3
KEY_BUCKETS = 4096
SEED = 17
LEAST_QUALITY = 0.001
NOT_PLAIN = r"[0-9#*$%&|<>{}\[\]=_~^\\!]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(words_of(text)).cast("long")


def plain_share(text: Column) -> Column:
    """Default quality weight: the share of characters that are no symbols or digits, at least 0.05."""
    length = F.char_length(text)
    plain = F.char_length(F.regexp_replace(text, NOT_PLAIN, ""))
    return F.greatest(F.coalesce(plain / F.nullif(length, F.lit(0)), F.lit(1.0)), F.lit(0.05))


def sampling_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """A key in [0, 1), small for documents to take early.

    It is ``1 - u ** (1 / weight)`` with ``u`` uniform from a hash of the id,
    which sorts as the exponential variable ``-ln(u) / weight`` does.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / F.lit(float(1 << 53))
    return 1 - F.pow(u, 1 / weight)


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the distinct sources by code point, null last."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % 3 + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target``: shares by weight, none above ``max_epochs`` times its source.

    A common level ``t`` gives each source ``min(limit, weight * t)``. With the
    sources sorted by limit per weight, the level that spends the whole budget
    is the largest of (budget - limits before) / (weights from here on). Both
    inputs have one row per source. A source without a weight gets nothing.
    """
    table = (sizes.join(weights.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
             .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
             .withColumn("limit", F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0).cast("double")))
    everything = W.partitionBy()
    by_need = W.orderBy((F.col("limit") / F.nullif("weight", F.lit(0.0))).asc_nulls_first(), F.col("source"))
    before = F.coalesce(F.sum("limit").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, W.unboundedFollowing))
    budget = F.least(F.sum("source_size").over(everything), F.sum("limit").over(everything))
    level = table.withColumn("_level", (budget - before) / F.nullif(rest, F.lit(0.0)))
    return level.select("source", "source_size", F.coalesce(
        F.least("limit", F.col("weight") * F.max("_level").over(everything)), F.lit(0.0)).alias("target"))


def mixing_plan(sized: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source, how often it is taken whole and up to which key its documents are taken once more.

    ``sized`` has ``source``, ``size`` and ``key`` per document. The sample ends
    with the document that brings its sum nearest to the budget. Documents
    that share a key are taken together.
    """
    bucket = F.floor(F.col("key") * KEY_BUCKETS).cast("int")
    sums = stored(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    plan = (targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = stored(plan).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    up_to = F.sum("size").over(W.partitionBy("source").orderBy("bucket"))
    last = (sums.withColumn("before", up_to - F.col("size")).join(plan, same_source)
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
            .select("_source", F.col("bucket").alias("_bucket"), "before", "rest"))
    inside = (sized.withColumn("bucket", bucket).join(last, same_source & (F.col("bucket") == F.col("_bucket")))
              .groupBy("_source", "before", "rest", "key").agg(F.sum("size").alias("size")))
    middle = F.sum("size").over(W.partitionBy("_source").orderBy("key")) - F.col("size") / 2 + F.col("before")
    cuts = (inside.withColumn("_middle", middle).groupBy(F.col("_source").alias("_cut_source"))
            .agg(F.max(F.when(F.col("_middle") <= F.col("rest"), F.col("key"))).alias("_last_key"),
                 F.min(F.floor(F.col("key") * KEY_BUCKETS) / KEY_BUCKETS).alias("_first_key")))
    # Where no document of the last bucket fits, the sample ends before that bucket.
    return (plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .select(F.col("_source").alias("source"), "source_size", "target", "epochs",
                    F.col("_last_key").alias("last_key"), F.col("_first_key").alias("first_key")))


def copies_taken(key: Column, plan: Column) -> Column:
    """How often a document with this key is taken under its source's row of the plan."""
    sampled = F.coalesce((key <= plan["last_key"]) | (key < plan["first_key"]), F.lit(False))
    return (plan["epochs"] + sampled.cast("long")).cast("int")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Joins each row (structs ``row``, with ``source`` and ``key`` beside it) with its source's plan."""
    small = plan.select(F.col("source").alias("_plan_source"), F.struct(*plan.columns).alias("plan"))
    return rows.join(small, F.col("source").eqNullSafe(F.col("_plan_source")))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, quality: Column | None = None) -> DataFrame:
    """``docs`` mixed to the weights: each row appears as often as it is taken, columns unchanged.

    Where a source is taken in part, documents of greater ``quality`` are likelier to be in it.
    It is a positive number from the columns of ``docs``, such as a model's score (null or less
    than a thousandth: a thousandth); by default the share of plain characters.
    Null texts have size 0. Null sources form one source. Repeated rows share
    a key and are taken together. An empty table stays empty.
    """
    weight = plain_share(F.col("text")) if quality is None else F.greatest(quality, F.lit(LEAST_QUALITY))
    key = sampling_key(F.col("doc_id"), weight)
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")))
    plan = stored(mixing_plan(sized, weights if weights is not None else rotating_weights(sized)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", key.alias("key"))
    taken = _planned(rows, plan).select("row", copies_taken(F.col("key"), F.col("plan")).alias("copies"))
    return (taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and how many of its words the mix takes."""
    docs = documents(spark, tables_dir)
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               sampling_key(F.col("doc_id"), plain_share(F.col("text"))).alias("key")))
    plan = stored(mixing_plan(sized, rotating_weights(sized)))
    return _planned(sized, plan).select(
        "doc_id", "size", F.col("plan.source_size").alias("source_size"), F.col("plan.target").alias("target"),
        (F.col("size") * copies_taken(F.col("key"), F.col("plan"))).alias("taken"))
