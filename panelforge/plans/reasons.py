"""Which kinds of data speak for each customer's predicted class.

Every customer is scored once as they are and once without each block of inputs.
How much the predicted class loses without a block is the block's support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.learners.stack import StackModel
from panelforge.plans import features as FE
from panelforge.plans import modelling as ml
from panelforge.plans.runs import SCORING

BLOCKS = {
    "milestones": FE.MILESTONE_COLUMNS,
    "behaviour": FE.BEHAVIOUR_COLUMNS,
    "deposits": FE.DEPOSIT_COLUMNS,
    "assets": FE.ASSET_COLUMNS,
    "history": ["label_pre_q"],
    "profile": FE.PROFILE_COLUMNS,
}
EVERYTHING = -1  # stands for no block left out


def absent_bins(spark: SparkSession, model: StackModel) -> list[int]:
    """The bin of each model input for a customer of whom nothing is known."""
    nothing = [F.lit(FE.ABSENT_VALUES.get(c)).cast("double").alias(c) for c in model.config.inputs]
    return model.binned(spark.range(1).select(*nothing)).first()["bins"]


def support_by_block(spark: SparkSession, model: StackModel, customers: DataFrame) -> DataFrame:
    """Per customer and block: the predicted class, its probability with and without the block, support and rank.

    A customer who already lacks a block isn't scored again for it: its support is 0.
    """
    key, names = model.config.key, list(BLOCKS)
    absent = F.array(*[F.lit(b) for b in absent_bins(spark, model)])
    block_of = F.array(*[F.lit(next(n for n, name in enumerate(names) if c in BLOCKS[name])) for c in model.config.inputs])
    left_out = F.transform("_all", lambda b, i: F.when(F.get(block_of, i) == F.col("_block"), F.get(absent, i)).otherwise(b))
    rows = (model.binned(customers).select(key, F.col("bins").alias("_all"), F.explode(F.sequence(F.lit(EVERYTHING), F.lit(len(names) - 1))).alias("_block"))
            .withColumn("bins", left_out).filter((F.col("_block") == EVERYTHING) | (F.col("bins") != F.col("_all"))))
    scored = model.predict_binned(rows.select(key, "_block", "bins"), keep=("_block",))
    known = scored.groupBy(key).agg(  # at most seven rows a customer
        F.max(F.when(F.col("_block") == EVERYTHING, F.col("class_index"))).alias("_class"),
        F.map_from_entries(F.collect_list(F.struct("_block", "probability"))).alias("_by_block"))
    chance = known.select(key, "_class", F.transform_values("_by_block", lambda _, p: F.get(p, F.col("_class"))).alias("_p"))
    whole = F.col("_p")[EVERYTHING]
    without = [F.coalesce(F.col("_p")[n], whole) for n in range(len(names))]
    ordered = F.sort_array(F.array(*[F.struct((p - whole).alias("loss"), F.lit(n).alias("n"), F.lit(name).alias("block"), p.alias("p"))
                                     for n, (name, p) in enumerate(zip(names, without))]))
    ranked = chance.select(key, "_class", whole.alias("p_pred"), F.posexplode(ordered).alias("_at", "_one"))
    return ranked.select(
        key, F.col("_one.block").alias("block"), (F.col("_class") - model.config.label_offset).cast("int").alias("pred"), "p_pred",
        F.col("_one.p").alias("p_without"), (F.col("p_pred") - F.col("_one.p")).alias("support"), (F.col("_at") + 1).alias("rank"))


def prediction_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explains the saved stack's prediction for every scoring customer; an error when no stack is saved."""
    return support_by_block(spark, ml.saved_stack(spark, tables_dir), ml.stored_features(spark, tables_dir, SCORING))
