"""Modelling jobs: train and evaluate the stack, score the next quarter, and inspect the fit.

The stack is trained once per input folder and settings, saved under the
shared working folder, and reused: a saved stack is loaded instead of
retrained (delete its folder, or pass ``overwrite=True``, to retrain).
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import argmax_class
from panelforge.learners.binning import percentile_table
from panelforge.learners.boosting import KAPPA, LOG_LOSS, PRESET_A, FitSpec, StopMetric, train_concurrently
from panelforge.learners.stack import (
    CLASS, LABEL, StackConfig, StackModel, balanced_meta_coefficients, fit_stack,
)
from panelforge.operators.metrics import cohen_kappa, log_loss_term
from panelforge.operators.sampling import stratified_folds as sampling_folds
from panelforge.operators.sampling import stratified_rank, three_way_split
from panelforge.plans import features as FE
from panelforge.plans.runs import RUNS, SCORING, TRAINING, Run
from panelforge.session import table_path, work_dir
from panelforge.sources.buckets import read_bucketed, write_bucketed
from panelforge.sources.stored import file_stamps, matching_paths, materialize_once, path_exists, stored_for_run

KEY = FE.KEY
# Inputs the model leaves out of the 110 features.
DROPPED_INPUTS = ("B2_6m_min", "B4_6m_sum", "C2_last_two_diff", "X7_start_end_diff", "X7_std",
                  "X7_consist_diff_max", "X7_consist_diff_min", "I6", "I16", "I18", "I20")
MODEL_INPUTS = tuple(c for c in FE.FEATURE_COLUMNS if c not in DROPPED_INPUTS)
CLASS_NAMES = ("m1", "0", "1")  # classes -1, 0, 1 after the offset

_FITTED: dict[str, StackModel] = {}
_IDENTITIES: dict[str, tuple[dict, str]] = {}  # per folder of tables, its files when they were last read and their identity


def default_config() -> StackConfig:
    return StackConfig(key=KEY, inputs=MODEL_INPUTS)


INPUT_TABLES = ("asset_snapshots", "deposit_snapshots", "behaviour_snapshots", "life_events",
                "customer_profiles", "quarter_rosters", "quarter_labels")


def input_identity(spark: SparkSession, tables_dir: str) -> str:
    """Row count and sum of row hashes of every input table: equal data has one identity, in any folder and layout.

    The tables are read again only when one of their files has changed.
    """
    files = {}
    for name in INPUT_TABLES:
        for below in ("", "/*", "/*/*"):
            files |= file_stamps(spark, f"{table_path(tables_dir, name)}{below}")
    known = _IDENTITIES.get(tables_dir)
    if known is None or known[0] != files:
        known = _IDENTITIES[tables_dir] = (files, _content_identity(spark, tables_dir))
    return known[1]


def _content_identity(spark: SparkSession, tables_dir: str) -> str:
    parts = []
    for name in INPUT_TABLES:
        table = spark.read.parquet(table_path(tables_dir, name))
        parts.append(table.agg(F.lit(name).alias("name"), F.count("*").alias("n"), F.coalesce(
            F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")), F.lit(0)).cast("string").alias("checksum")))
    return ";".join(sorted(f"{r['name']}:{r['n']}:{r['checksum']}" for r in reduce(DataFrame.unionByName, parts).collect()))


BLOCK_BUCKETS = 64
FEATURES_VERSION = 1  # raise it when the feature recipe changes, so stored tables are built anew


def stored_features(spark: SparkSession, tables_dir: str, run: Run, overwrite: bool = False) -> DataFrame:
    """A run's feature table, built and stored on first use and read from the store afterwards.

    The store is keyed by the inputs' content, so changed inputs build a new table.
    """
    identity = f"{FEATURES_VERSION};{input_identity(spark, tables_dir)}"
    path = f"{work_dir(spark)}/panelforge/features/{hashlib.sha1(identity.encode()).hexdigest()[:16]}/{run.name}"
    return materialize_once(spark, path, lambda: FE.feature_table_in_steps(spark, tables_dir, run), overwrite)


def stored_blocks(spark: SparkSession, tables_dir: str, run: Run) -> dict[str, DataFrame]:
    """The run's feature blocks, each stored in the same hash buckets of the customer, so that they join without a shuffle.

    A block is built once per content of the inputs. One that was not written
    to the end is written again to a new folder.
    """
    identity = f"{FEATURES_VERSION};{input_identity(spark, tables_dir)}"
    area = f"{work_dir(spark)}/panelforge/blocks/{hashlib.sha1(identity.encode()).hexdigest()[:16]}/{run.name}"
    out = {}
    for name, block in FE.feature_blocks(FE.Tables(spark, tables_dir), run).items():
        done = matching_paths(spark, f"{area}/{name}-*/_SUCCESS")
        path = done[0].rpartition("/")[0] if done else f"{area}/{name}-{uuid.uuid4().hex}"
        if not done:
            write_bucketed(block, path, [KEY], BLOCK_BUCKETS)
        out[name] = read_bucketed(spark, path, block.schema, [KEY], BLOCK_BUCKETS)
    return out


def wide_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature table, joined from its stored blocks bucket by bucket."""
    return FE.assemble(stored_blocks(spark, tables_dir, TRAINING))


def feature_store(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Stores both feature tables where they are missing and describes each as the store holds it."""
    parts = []
    for run in RUNS:
        table = stored_features(spark, tables_dir, run, overwrite)
        labelled = F.count(LABEL) if LABEL in table.columns else F.lit(0).cast("bigint")
        parts.append(table.agg(
            F.lit(run.name).alias("feature_table"), F.count(F.lit(1)).alias("rows"), labelled.alias("labelled"),
            F.lit(len(set(table.columns) - {KEY, LABEL})).alias("features"), F.sum("total_assets").alias("total_assets")))
    return reduce(DataFrame.unionByName, parts)


def stack_path(spark: SparkSession, tables_dir: str, config: StackConfig) -> str:
    """Where the stack for these inputs and settings is saved, under the shared working folder."""
    identity = input_identity(spark, tables_dir) + config.fingerprint()
    digest = hashlib.sha1(identity.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/panelforge/stacks/{digest}"


def saved_stack(spark: SparkSession, tables_dir: str, config: StackConfig | None = None) -> StackModel:
    """The saved stack for these tables; an error when none has been trained."""
    config = config or default_config()
    path = stack_path(spark, tables_dir, config)
    if path in _FITTED:
        return _FITTED[path]
    model = StackModel.load(spark, path, config)
    _FITTED[path] = model
    return model


def trained_stack(spark: SparkSession, tables_dir: str, config: StackConfig | None = None,
                  overwrite: bool = False) -> StackModel:
    """The stack for these tables: reused when saved, otherwise trained and saved."""
    config = config or default_config()
    path = stack_path(spark, tables_dir, config)
    if not overwrite:
        if path in _FITTED:
            return _FITTED[path]
        if path_exists(spark, f"{path}/manifest"):
            return saved_stack(spark, tables_dir, config)
    table = stored_features(spark, tables_dir, TRAINING)
    model = fit_stack(spark, table, config, log=lambda m: None, cache_path=f"{path}/boosting")
    model.save(spark, path)
    _FITTED[path] = model
    return model


def _class_columns(array_col: str, prefix: str = "p_") -> list:
    return [F.col(array_col)[k].alias(f"{prefix}{name}") for k, name in enumerate(CLASS_NAMES)]


def _test_rows(spark: SparkSession, tables_dir: str, model: StackModel) -> DataFrame:
    table = stored_features(spark, tables_dir, TRAINING)
    test_keys = model.split.filter(F.col("split") == "test").select(KEY, F.col("label").alias(CLASS))
    return table.join(test_keys, KEY)


# Training and scoring -------------------------------------------------------------

def stack_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes and the stack's Cohen kappa on the stratified 30% hold-out."""
    model = trained_stack(spark, tables_dir)
    sizes = model.split.groupBy().pivot("split", ["train", "valid", "test"]).agg(F.count(F.lit(1)))
    scored = model.predict(_test_rows(spark, tables_dir, model), keep=(CLASS,))
    kappa = cohen_kappa(scored, CLASS, "class_index").select("kappa").scalar()
    return sizes.select(F.col("train").alias("n_train"), F.col("valid").alias("n_valid"),
                        F.col("test").alias("n_test"), kappa.alias("test_kappa"))


def predictions(spark: SparkSession, tables_dir: str, model: StackModel | None = None) -> DataFrame:
    """``(cust_no, pred)`` for every scoring customer, classes back in -1..1."""
    model = model or saved_stack(spark, tables_dir)
    table = stored_features(spark, tables_dir, SCORING)
    scored = model.predict(table)
    return scored.select(KEY, (F.col("class_index") - model.config.label_offset).cast("int").alias("pred"))


def stack_batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the scoring table with the saved stack and writes ``(cust_no, pred)`` as Parquet.

    A missing saved stack is an error: scoring never trains one silently.
    """
    model = saved_stack(spark, tables_dir)
    out = f"{stack_path(spark, tables_dir, model.config)}/predictions"
    predictions(spark, tables_dir, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _has_saved(spark: SparkSession, tables_dir: str) -> bool:
    path = stack_path(spark, tables_dir, default_config())
    return path in _FITTED or path_exists(spark, f"{path}/manifest")


def train_or_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the saved stack when one exists, otherwise trains and evaluates one."""
    if _has_saved(spark, tables_dir):
        preds = stack_batch_score(spark, tables_dir)
        return preds.select(F.lit("score").alias("mode"), KEY, "pred", F.lit(None).cast("double").alias("test_kappa"))
    metrics = stack_train_evaluate(spark, tables_dir)
    return metrics.select(F.lit("train").alias("mode"), F.lit(None).cast("string").alias(KEY),
                          F.lit(None).cast("int").alias("pred"), "test_kappa")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring customers' classes as the fitted stack predicts them, and as a saved and loaded copy does.

    A stack that was itself loaded could not show a fault in saving, so it is fitted again.
    Raises ``ValueError`` when the level-2 table does not come back as it was saved.
    """
    model = trained_stack(spark, tables_dir)
    if model.loaded:
        model = fit_stack(spark, stored_features(spark, tables_dir, TRAINING), model.config, log=lambda m: None)
    path = stack_path(spark, tables_dir, model.config)
    model.save(spark, f"{path}/roundtrip")
    loaded = StackModel.load(spark, f"{path}/roundtrip", model.config)
    saved, reread = (m.level2.select(sorted(m.level2.columns)) for m in (model, loaded))
    if not saved.exceptAll(reread).isEmpty() or not reread.exceptAll(saved).isEmpty():
        raise ValueError("the reloaded level-2 table differs from the saved one")
    first = predictions(spark, tables_dir, model).withColumnRenamed("pred", "pred_saved")
    return first.join(predictions(spark, tables_dir, loaded).withColumnRenamed("pred", "pred_loaded"), KEY, "full_outer")


# Parts of the fit -----------------------------------------------------------------

def labelled_customers(spark: SparkSession, tables_dir: str, config: StackConfig) -> DataFrame:
    """Key, label and class index of the customers in the training table that have a label."""
    tables = FE.Tables(spark, tables_dir)
    rows = FE.quarter_extract(tables.life_events, tables.quarter_rosters, TRAINING.roster_quarter).select(KEY)
    labels = FE.quarter_labels(tables.quarter_labels, TRAINING.target_quarter).filter(F.col(LABEL).isNotNull())
    return rows.join(labels, KEY).select(KEY, LABEL, (F.col(LABEL) + config.label_offset).cast("int").alias(CLASS))


def split_assignment(spark: SparkSession, tables_dir: str, config: StackConfig | None = None) -> DataFrame:
    """``(cust_no, label, split, fold)`` of every labelled training customer.

    The same seeded, exactly stratified assignment the stack is fitted with:
    it depends only on the key, the class and the seed, so it needs no model.
    """
    config = config or default_config()
    split = three_way_split(labelled_customers(spark, tables_dir, config), CLASS, KEY, config.seed)
    train = sampling_folds(split.filter(F.col("split") == "train"), CLASS, KEY, config.seed, config.folds)
    others = split.filter(F.col("split") != "train").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(others).select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split", "fold")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train / valid / test membership of every labelled training customer."""
    config = default_config()
    split = three_way_split(labelled_customers(spark, tables_dir, config), CLASS, KEY, config.seed)
    return split.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fold of every train-split customer."""
    return split_assignment(spark, tables_dir).filter(F.col("split") == "train").select(KEY, LABEL, "fold")


def out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each train row's class probabilities from the fold model that did not see it, per learner."""
    model = trained_stack(spark, tables_dir)
    parts = [model.level2.select(KEY, F.lit(n).alias("learner"), "fold", *_class_columns(f"p_{n}"))
             for n in model.learner_names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _boosted(spark: SparkSession, tables_dir: str, learner: str) -> DataFrame:
    model = trained_stack(spark, tables_dir)
    from panelforge.learners.stack import score_wide
    test = model.binned(_test_rows(spark, tables_dir, model))
    scored = score_wide(test, KEY, {learner: [model.full_forests[learner]]}, mode="mean",
                        n_classes=model.n_classes)
    return scored.select(KEY, *_class_columns(f"p_{learner}"),
                         (argmax_class(f"p_{learner}") - model.config.label_offset).cast("int").alias("pred"))


def boosted_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split probabilities of one preset-A boosted learner fitted on the whole train split."""
    return _boosted(spark, tables_dir, "a")


def boosted_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split probabilities of one preset-B boosted learner fitted on the whole train split."""
    return _boosted(spark, tables_dir, "b")


def boosting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner, fold and round: training and validation kappa and loss, and elapsed time."""
    model = trained_stack(spark, tables_dir)
    return model.history.filter(~F.col("learner").endswith(":full"))


def best_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold fit: the round kept by early stopping and the round training stopped at."""
    model = trained_stack(spark, tables_dir)
    rows = [r for r in model.best if r[1] >= 0]
    return spark.createDataFrame(rows, "learner string, fold int, best_iteration int, last_iteration int, "
                                       "best_kappa double")


def iteration_metric(spark: SparkSession, tables_dir: str,
                     metrics: tuple[StopMetric, ...] = (KAPPA, LOG_LOSS)) -> DataFrame:
    """The preset-A learner fitted on the train rows once per stopping metric, and where each fit stopped.

    Inputs are binned as in the stack. Callers can pass metrics of their own, with their direction.
    """
    model = trained_stack(spark, tables_dir)
    inputs = model.config.inputs
    table = stored_features(spark, tables_dir, TRAINING).drop(LABEL).join(model.split, KEY)
    data = model.binned(table).select(KEY, LABEL, "bins", "split", "fold")
    fits = [FitSpec(PRESET_A.name, None, PRESET_A) for _ in metrics]
    results = train_concurrently(spark, data, fits, len(inputs), len(CLASS_NAMES), key=KEY, metrics=list(metrics))
    rows = [(m.name, m.higher_is_better, r.best_iteration, r.last_iteration, r.history[r.best_iteration]["watched"])
            for m, r in zip(metrics, results)]
    return spark.createDataFrame(rows, "metric string, higher_is_better boolean, best_iteration int, "
                                       "last_iteration int, best_value double")


def balanced_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meta-learner's intercept and weights per class."""
    model = trained_stack(spark, tables_dir)
    names = [f"w_{n}_{c}" for n in model.learner_names for c in CLASS_NAMES]
    schema = "class int, intercept double, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(balanced_meta_coefficients(model), schema)


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold kappa of each meta-learner C on the grid, and the one chosen."""
    model = trained_stack(spark, tables_dir)
    best_index = max(range(len(model.grid)), key=lambda i: (model.grid[i][2], -i))
    rows = [(c, i, m, i == best_index) for c, i, m in model.grid]
    return spark.createDataFrame(rows, "C double, grid_index int, mean_kappa double, best boolean")


def fold_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring customer and learner, probabilities averaged over the learner's fold models."""
    model = trained_stack(spark, tables_dir)
    wide = model.fold_average(stored_features(spark, tables_dir, SCORING))
    parts = [wide.select(KEY, F.lit(n).alias("learner"), *_class_columns(f"p_{n}")) for n in model.learner_names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stack_logloss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-loss, accuracy and kappa of the stack on the test split, and the log-loss of class priors."""
    model = trained_stack(spark, tables_dir)
    scored = stored_for_run(model.predict(_test_rows(spark, tables_dir, model), keep=(CLASS,)))
    priors = (model.split.filter(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    n_train = priors.select(F.sum("n")).scalar()
    prior_p = priors.select(F.col("label").alias(CLASS), (F.col("n") / n_train).alias("_prior"))
    with_prior = scored.join(F.broadcast(prior_p), CLASS, "left")
    kappa = cohen_kappa(scored, CLASS, "class_index").select("kappa").scalar()
    return with_prior.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(log_loss_term("probability", CLASS)).alias("logloss"),
        F.avg((F.col("class_index") == F.col(CLASS)).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(F.coalesce("_prior", F.lit(0.0)), F.lit(1e-15)))).alias("prior_logloss"),
    ).select("n_test", "logloss", "accuracy", kappa.alias("kappa"), "prior_logloss")


def predicted_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tab of each scoring customer's previous class against the predicted class."""
    model = trained_stack(spark, tables_dir)
    table = stored_features(spark, tables_dir, SCORING)
    preds = predictions(spark, tables_dir, model)
    return (table.select(KEY, F.col("label_pre_q").cast("int")).join(preds, KEY)
            .groupBy("label_pre_q", "pred").agg(F.count(F.lit(1)).alias("n")))


def shuffled_inputs(rows: DataFrame, key: str, seed: int, inputs: tuple[str, ...]) -> DataFrame:
    """Every row once as it is (``input`` null) and once per input with that input's bin taken from another row.

    All rows are put in a random order that follows from the seed and their keys,
    and each takes its value from the next one, the last from the first. The order is
    found in hash buckets, so no task sees all rows.
    """
    ranked = stored_for_run(stratified_rank(rows.withColumn("_all", F.lit(0)), "_all", key, f"{seed}:shuffle"))
    donors = ranked.select(F.pmod(F.col("_rank") - 1, F.col("_class_n")).alias("_rank"), F.col("bins").alias("_other"))
    at = F.explode(F.array(*[F.lit(i) for i in range(-1, len(inputs))]))
    pairs = ranked.join(donors, "_rank").drop("_rank", "_class_n", "_all").withColumn("_at", at)
    bins = F.transform("bins", lambda b, i: F.when(i == F.col("_at"), F.get("_other", i)).otherwise(b))
    name = F.get(F.array(*[F.lit(c) for c in inputs]), F.nullif("_at", F.lit(-1)))
    return pairs.withColumns({"bins": bins, "input": name}).drop("_at", "_other")


def input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the trained stack's kappa on the test rows drops when one input is shuffled among them, per input."""
    model = trained_stack(spark, tables_dir)
    config = model.config
    test = model.binned(_test_rows(spark, tables_dir, model)).select(KEY, CLASS, "bins")
    rows = shuffled_inputs(test, KEY, config.seed, config.inputs).repartition(4 * spark.sparkContext.defaultParallelism)
    kappas = stored_for_run(cohen_kappa(model.predict_binned(rows, keep=("input", CLASS)), CLASS, "class_index", by=("input",)))
    base = kappas.filter("input is null").select("kappa").scalar()
    drops = kappas.filter("input is not null").select(
        F.col("input").alias("feature"), base.alias("base_kappa"), F.col("kappa").alias("shuffled_kappa"), (base - F.col("kappa")).alias("kappa_drop"))
    # One row per input, so the ranking is small.
    return drops.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("kappa_drop"), "feature")))


# Feature-table profiles ----------------------------------------------------------

def feature_quantile_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles 1..99 of every model input over the train split."""
    config = default_config()
    train_keys = split_assignment(spark, tables_dir, config).filter(F.col("split") == "train").select(KEY)
    table = stored_features(spark, tables_dir, TRAINING).join(train_keys, KEY)
    rows = table.withColumns({c: F.col(c) + F.lit(config.label_offset) for c in config.shifted_inputs})
    return percentile_table(rows, list(MODEL_INPUTS))


def _null_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    wide = table.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.when(F.col(c).isNull(), True)).alias(f"n|{c}") for c in columns],
                     *[F.avg(F.col(c).cast("double")).alias(f"m|{c}") for c in columns])
    stacked = ", ".join(f"'{c}', `n|{c}`, `m|{c}`" for c in columns)
    return wide.selectExpr("_rows AS rows", f"stack({len(columns)}, {stacked}) AS (column, nulls, mean)")


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the training feature table: rows, nulls and the null share."""
    table = stored_features(spark, tables_dir, TRAINING)
    columns = [c for c in table.columns if c != KEY]
    return _null_counts(table, columns).select(
        "column", "rows", "nulls", F.try_divide(F.col("nulls"), F.col("rows")).alias("null_share"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model input: null counts and means in the training versus the scoring table."""
    train = _null_counts(stored_features(spark, tables_dir, TRAINING), list(MODEL_INPUTS))
    score = _null_counts(stored_features(spark, tables_dir, SCORING), list(MODEL_INPUTS))
    return (train.select(F.col("column").alias("feature"), F.col("rows").alias("train_rows"),
                         F.col("nulls").alias("train_nulls"), F.col("mean").alias("train_mean"))
            .join(score.select(F.col("column").alias("feature"), F.col("rows").alias("score_rows"),
                               F.col("nulls").alias("score_nulls"), F.col("mean").alias("score_mean")), "feature"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["LABEL"]
