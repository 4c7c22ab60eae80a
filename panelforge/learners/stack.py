"""A stacked classifier: boosted-tree base learners on folds, a logistic meta-learner on top.

Fitting:

1. drop unlabelled rows, shift classes to 0-based indices;
2. an exact stratified 49/21/30 train / valid / test split and five stratified
   folds of the train rows (seeded hashes, no class-sized task);
3. quantile bins of every input, learnt on the train rows;
4. every base learner is fitted once per fold (on the other four folds,
   early-stopped on the valid rows), each fit in a task of its own, and scores
   its held-out fold: the out-of-fold probabilities;
5. the level-2 table (out-of-fold probabilities per learner and the class)
   trains the balanced logistic meta-learner, whose ``C`` is chosen by
   cross-validated kappa on the same folds, then refitted on all level-2 rows.

Scoring averages each learner's fold models (sum divided by the fold count)
and feeds the concatenated probabilities to the meta-learner.

Everything a fitted stack needs is saved as Parquet tables (trees, bins,
manifest, level-2 table) plus MLlib's own format for the meta-learner, so a
stack saved on one cluster loads on another.
"""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.learners import boosting as _boosting
from panelforge.learners.binning import bin_borders, with_bins
from panelforge.learners.boosting import (
    PRESET_A, PRESET_B, BoostingSettings, FitResult, FitSpec, Forest, softmax_np, train_concurrently,
)
from panelforge.learners.logistic import BalancedLogistic, KappaEvaluator
from panelforge.operators.sampling import stratified_folds, three_way_split
from panelforge.sources.stored import path_exists

LABEL = "label"
CLASS = "_class"  # 0-based class index used inside the stack
SEED = 2022
C_GRID = (1.0, 2.0, 4.0, 0.5)
FOLDS = 5
FORMAT_VERSION = 3
ROWS_PER_LEVEL2_PARTITION = 200_000


@dataclass
class StackConfig:
    key: str = "cust_no"
    inputs: tuple[str, ...] = ()
    shifted_inputs: tuple[str, ...] = ("label_pre_q",)
    label_offset: int = 1
    seed: int = SEED
    folds: int = FOLDS
    learners: tuple[BoostingSettings, ...] = (PRESET_A, PRESET_B)
    c_grid: tuple[float, ...] = C_GRID
    divisor: float | None = None  # None: the fold count
    fold_models: str = "each"  # "last" repeats the last fold's model, as an old recipe did

    def fingerprint(self) -> str:
        payload = asdict(self)
        payload["format"] = FORMAT_VERSION
        return json.dumps(payload, sort_keys=True, default=str)


@dataclass
class StackModel:
    config: StackConfig
    borders: dict[str, list[float]]
    forests: dict[str, list[Forest]]  # learner name -> one forest per fold
    full_forests: dict[str, Forest]  # learner name -> forest fitted on the whole train split
    meta: LogisticRegressionModel
    n_classes: int
    level2: DataFrame | None = None
    split: DataFrame | None = None
    history: DataFrame | None = None
    grid: list[tuple[float, int, float]] = field(default_factory=list)
    best: list[tuple[str, int, int, int, float]] = field(default_factory=list)
    loaded: bool = False  # from a saved stack, not fitted in this application

    @property
    def learner_names(self) -> list[str]:
        return [s.name for s in self.config.learners]

    # Inputs ---------------------------------------------------------------------

    def model_inputs(self, table: DataFrame) -> DataFrame:
        """The input columns as the learners see them (shifted ones plus the offset)."""
        cfg = self.config
        shifted = {c: F.col(c) + F.lit(cfg.label_offset) for c in cfg.shifted_inputs if c in table.columns}
        return table.withColumns(shifted)

    def binned(self, table: DataFrame) -> DataFrame:
        return with_bins(self.model_inputs(table), list(self.config.inputs), self.borders)

    # Scoring ------------------------------------------------------------------------

    def _groups(self) -> dict[str, list[Forest]]:
        if self.config.fold_models == "last":
            return {n: [fs[-1]] * len(fs) for n, fs in self.forests.items()}
        return self.forests

    def fold_average(self, table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Per row and learner, the mean class probabilities of the learner's fold models."""
        return self._fold_average(self.binned(table), keep)

    def _fold_average(self, binned: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        return score_wide(binned, self.config.key, self._groups(), mode="mean",
                          divisor=self.config.divisor, keep=keep, n_classes=self.n_classes)

    def predict(self, table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """``(key, *keep, probability array, class index)`` from the meta-learner."""
        level1 = self.fold_average(table, keep)
        return self.meta_predict(level1, keep)

    def predict_binned(self, binned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """As ``predict``, for rows whose inputs are already ``bins``."""
        return self.meta_predict(self._fold_average(binned, keep), keep)

    def meta_predict(self, level1: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        names = self.learner_names
        feats = array_to_vector(F.concat(*[F.col(f"p_{n}") for n in names]))
        scored = self.meta.transform(level1.withColumn("features", feats))
        return scored.select(self.config.key, *keep,
                             vector_to_array("probability").alias("probability"),
                             F.col("prediction").cast("int").alias("class_index"))

    # Persistence -----------------------------------------------------------------

    def save(self, spark: SparkSession, path: str) -> None:
        cfg = self.config
        named = {f"{n}#{j}": f for n, fs in self.forests.items() for j, f in enumerate(fs)}
        named.update({f"{n}:full#0": f for n, f in self.full_forests.items()})
        save_forests(spark, named, path)
        spark.createDataFrame([(c, [float(b) for b in self.borders[c]]) for c in cfg.inputs],
                              "feature string, borders array<double>") \
            .write.mode("overwrite").parquet(f"{path}/borders")
        self.meta.write().overwrite().save(f"{path}/meta")
        if self.level2 is not None:
            self.level2.write.mode("overwrite").parquet(f"{path}/level2")
        if self.split is not None:
            self.split.write.mode("overwrite").parquet(f"{path}/split")
        if self.history is not None:
            self.history.write.mode("overwrite").parquet(f"{path}/history")
        spark.createDataFrame(self.grid, "C double, grid_index int, mean_kappa double") \
            .write.mode("overwrite").parquet(f"{path}/grid")
        spark.createDataFrame(self.best, "learner string, fold int, best_iteration int, "
                                         "last_iteration int, best_kappa double") \
            .write.mode("overwrite").parquet(f"{path}/best")
        manifest = {"config": cfg.fingerprint(), "n_classes": self.n_classes,
                    "folds": {n: len(f) for n, f in self.forests.items()}}
        # The manifest is written last: its presence marks a complete stack.
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string") \
            .write.mode("overwrite").parquet(f"{path}/manifest")

    @staticmethod
    def load(spark: SparkSession, path: str, config: StackConfig) -> "StackModel":
        if not path_exists(spark, f"{path}/manifest"):
            raise FileNotFoundError(f"no saved stack at {path}")
        manifest = json.loads(spark.read.parquet(f"{path}/manifest").first()["manifest"])
        if manifest["config"] != config.fingerprint():
            raise ValueError(f"the stack at {path} was fitted with other settings")
        k = manifest["n_classes"]
        borders = {r["feature"]: list(r["borders"]) for r in spark.read.parquet(f"{path}/borders").collect()}
        built = load_forests(spark, path, k)
        forests, full = {}, {}
        for s in config.learners:
            forests[s.name] = [built[f"{s.name}#{j}"] for j in range(manifest["folds"][s.name])]
            if f"{s.name}:full#0" in built:
                full[s.name] = built[f"{s.name}:full#0"]
        meta = LogisticRegressionModel.load(f"{path}/meta")
        grid = [tuple(r) for r in spark.read.parquet(f"{path}/grid").orderBy("grid_index").collect()]
        best = [tuple(r) for r in spark.read.parquet(f"{path}/best").collect()]
        optional = {}
        for name in ("level2", "split", "history"):
            optional[name] = spark.read.parquet(f"{path}/{name}") if path_exists(spark, f"{path}/{name}") else None
        return StackModel(config, borders, forests, full, meta, k, grid=grid, best=best, loaded=True, **optional)


def save_forests(spark: SparkSession, named: dict[str, Forest], path: str) -> None:
    """Stores named forests as two Parquet tables: splits and non-zero leaf values."""
    split_parts, leaf_parts = [], []
    for model, forest in named.items():
        t_idx, l_idx, n_idx = np.nonzero(forest.feat >= 0)
        split_parts.append(pd.DataFrame({
            "model": model, "tree": t_idx.astype("int32"), "level": l_idx.astype("int32"),
            "node": n_idx.astype("int32"), "feat": forest.feat[t_idx, l_idx, n_idx].astype("int32"),
            "thr": forest.thr[t_idx, l_idx, n_idx].astype("int32")}))
        lt, ln = np.nonzero(np.any(forest.leaf != 0, axis=2))
        leaf_parts.append(pd.DataFrame({
            "model": model, "tree": lt.astype("int32"), "node": ln.astype("int32"),
            "value": forest.leaf[lt, ln].astype("float64").tolist()}))
        # A marker row per forest records its depth and tree count.
        leaf_parts.append(pd.DataFrame({
            "model": [model], "tree": [np.int32(forest.leaf.shape[0] - 1)], "node": [np.int32(-1)],
            "value": [[float(forest.depth)]]}))
    spark.createDataFrame(pd.concat(split_parts, ignore_index=True),
                          "model string, tree int, level int, node int, feat int, thr int") \
        .write.mode("overwrite").parquet(f"{path}/splits")
    spark.createDataFrame(pd.concat(leaf_parts, ignore_index=True),
                          "model string, tree int, node int, value array<double>") \
        .write.mode("overwrite").parquet(f"{path}/leaves")


def load_forests(spark: SparkSession, path: str, n_classes: int) -> dict[str, Forest]:
    """Reads forests stored by ``save_forests`` back into arrays (model parameters, small)."""
    splits = spark.read.parquet(f"{path}/splits").toPandas()
    leaves = spark.read.parquet(f"{path}/leaves").toPandas()
    built: dict[str, Forest] = {}
    for model, lv in leaves.groupby("model"):
        marker = lv[lv["node"] < 0].iloc[0]
        depth, n_trees = int(marker["value"][0]), int(marker["tree"]) + 1
        feat = np.full((n_trees, depth, 1 << depth), -1, dtype=np.int32)
        thr = np.zeros((n_trees, depth, 1 << depth), dtype=np.int32)
        leaf = np.zeros((n_trees, 1 << depth, n_classes))
        sp = splits[splits["model"] == model]
        idx = (sp["tree"].to_numpy(), sp["level"].to_numpy(), sp["node"].to_numpy())
        feat[idx] = sp["feat"].to_numpy()
        thr[idx] = sp["thr"].to_numpy()
        values = lv[lv["node"] >= 0]
        if len(values):
            leaf[values["tree"].to_numpy(), values["node"].to_numpy()] = np.stack(values["value"].to_numpy())
        built[model] = Forest(feat, thr, leaf)
    return built


def score_wide(df: DataFrame, key: str, groups: dict[str, list[Forest]], mode: str = "mean",
               divisor: float | None = None, keep: tuple[str, ...] = (), route: str | None = None,
               n_classes: int = 3) -> DataFrame:
    """Scores binned rows with groups of forests inside ``mapInPandas``; adds ``p_{group}`` arrays.

    ``mode='mean'``: the sum of the group's forest probabilities divided by
    ``divisor`` (default: the group size). ``mode='route'``: the forest at
    index ``route`` (a column, e.g. the row's fold) scores the row alone.
    The forests are broadcast once; each Arrow batch runs through every tree
    with vectorised NumPy, so no shuffle is needed.
    """
    spark = df.sparkSession
    # The scoring code travels with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(_boosting)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(
        {g: [(f.feat, f.thr, f.leaf) for f in fs] for g, fs in groups.items()})
    cols = list(dict.fromkeys([key, *keep, "bins"] + ([route] if route else [])))
    inputs = df.select(*cols)
    out_fields = [f for f in inputs.schema.fields if f.name in (key, *keep)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema += "".join(f", `p_{g}` array<double>" for g in groups)

    def score(batches):
        models = {g: [Forest(*a) for a in arrays] for g, arrays in shared.value.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            bins = np.stack(pdf["bins"].to_numpy()).astype(np.int64)
            out = pdf[[key, *keep]].copy()
            for g, forests in models.items():
                if mode == "route":
                    which = pdf[route].to_numpy()
                    p = np.zeros((len(pdf), n_classes))
                    for j, forest in enumerate(forests):
                        m = which == j
                        if m.any():
                            p[m] = softmax_np(forest.margins(bins[m]))
                else:
                    total = sum(softmax_np(f.margins(bins)) for f in forests)
                    p = total / (divisor if divisor else len(forests))
                out[f"p_{g}"] = list(p)
            yield out

    return inputs.mapInPandas(score, schema)


def save_fit_results(spark: SparkSession, results: list[FitResult], depth: int, n_classes: int, path: str) -> None:
    """Stores finished boosted fits (trees and histories) so a later step can fail without losing them."""
    named = {f"{r.spec.learner}|{r.spec.fold}": Forest.from_trees(r.trees, r.spec.settings.max_depth, n_classes)
             for r in results}
    save_forests(spark, named, f"{path}/forests")
    rows = [(r.spec.learner, -1 if r.spec.fold is None else r.spec.fold, r.best_iteration, r.last_iteration,
             json.dumps(r.history)) for r in results]
    spark.createDataFrame(rows, "learner string, fold int, best int, last int, history string") \
        .write.mode("overwrite").parquet(f"{path}/fits")


def load_fit_results(spark: SparkSession, path: str, config: StackConfig, n_classes: int):
    """The stored fits as (spec, forest, best, last, history) tuples, or None when none are stored."""
    if not path_exists(spark, f"{path}/fits/_SUCCESS"):
        return None
    forests = load_forests(spark, f"{path}/forests", n_classes)
    by_name = {s.name: s for s in config.learners}
    out = []
    for r in spark.read.parquet(f"{path}/fits").collect():
        fold = None if r["fold"] < 0 else r["fold"]
        spec = FitSpec(r["learner"], fold, by_name[r["learner"]])
        # Leaves are keyed at the fit's own depth; drop any empty deeper level.
        forest = forests[f"{r['learner']}|{fold}"].trimmed(spec.settings.max_depth)
        out.append((spec, forest, r["best"], r["last"], json.loads(r["history"])))
    return out


def binned_rows(prepared: DataFrame, config: StackConfig, hold_out: bool = True) -> tuple[dict[str, list[float]], DataFrame]:
    """The inputs' bin borders, and every row as ``(key, label, bins, split, fold)``."""
    key = config.key
    # Checkpoints cut the long feature lineage, so every later job plans and
    # recovers from a short plan. The first also fixes the row numbers.
    prepared = prepared.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    # Ranking sorts and moves its rows several times, so the inputs stay out of it.
    split = three_way_split(prepared.select("_row", key, CLASS), CLASS, key, config.seed,
                            outer=0.7 if hold_out else 1.0).checkpoint(eager=True)
    train = stratified_folds(split.filter(F.col("split") == "train"), CLASS, key, config.seed, config.folds)
    others = split.filter(F.col("split") != "train").withColumn("fold", F.lit(None).cast("int"))
    assigned = prepared.join(train.unionByName(others).select("_row", "split", "fold"), "_row").checkpoint(eager=True)
    borders = bin_borders(assigned.filter(F.col("split") == "train"), list(config.inputs))
    data = with_bins(assigned, list(config.inputs), borders).select(key, F.col(CLASS).alias("label"), "bins", "split", "fold")
    return borders, data.checkpoint(eager=True)


def fit_stack(spark: SparkSession, table: DataFrame, config: StackConfig, log=print,
              cache_path: str | None = None, hold_out: bool = True) -> StackModel:
    """Fits the whole stack on a labelled feature table (rows with a null label are dropped).

    Without ``hold_out``, no rows are set aside for testing: 70% train and 30% validate.

    With ``cache_path``, the boosted fits are stored there as soon as they
    finish and reused by a later call, so only the cheap steps after them rerun.
    """
    key = config.key
    labelled = table.filter(F.col(LABEL).isNotNull())
    shifted = {c: F.col(c) + F.lit(config.label_offset) for c in config.shifted_inputs}
    prepared = labelled.withColumns(shifted).withColumn(CLASS, (F.col(LABEL) + config.label_offset).cast("int"))
    borders, data = binned_rows(prepared.select(key, CLASS, *config.inputs), config, hold_out)
    n_classes = data.select(F.max("label")).first()[0] + 1
    n_train = data.filter(F.col("split") == "train").count()
    fits = [FitSpec(s.name, j, s) for s in config.learners for j in range(config.folds)]
    fits += [FitSpec(s.name, None, s) for s in config.learners]
    depth = max(f.settings.max_depth for f in fits)  # the widest tree, for the stored arrays
    stored = load_fit_results(spark, cache_path, config, n_classes) if cache_path else None
    if stored is None:
        results = train_concurrently(spark, data, fits, len(config.inputs), n_classes, key=key, log=log)
        if cache_path:
            save_fit_results(spark, results, depth, n_classes, cache_path)
        stored = [(r.spec, Forest.from_trees(r.trees, r.spec.settings.max_depth, n_classes), r.best_iteration,
                   r.last_iteration, r.history) for r in results]
    forests: dict[str, list[Forest]] = {s.name: [None] * config.folds for s in config.learners}
    full: dict[str, Forest] = {}
    for spec, forest, _, _, _ in stored:
        if spec.fold is None:
            full[spec.learner] = forest
        else:
            forests[spec.learner][spec.fold] = forest
    results = [FitResult(spec, [], history, best, last) for spec, _, best, last, history in stored]

    # Out-of-fold probabilities: each train row scored by the model of its own fold.
    train_rows = data.filter(F.col("split") == "train")
    level2 = score_wide(train_rows, key, forests, mode="route", route="fold", keep=("label", "fold"),
                        n_classes=n_classes)
    # A few numbers per row: few partitions keep the many small steps of the meta-learner short. Scoring itself uses all.
    level2 = level2.checkpoint(eager=True).coalesce(max(1, -(-n_train // ROWS_PER_LEVEL2_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)

    # Meta-learner: C by cross-validated kappa on the same folds, refitted on all rows.
    names = [s.name for s in config.learners]
    meta_in = level2.withColumn("features", array_to_vector(F.concat(*[F.col(f"p_{n}") for n in names])))
    est = BalancedLogistic(featuresCol="features", labelCol="label")
    grid = ParamGridBuilder().addGrid(est.C, list(config.c_grid)).build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=KappaEvaluator(),
                        foldCol="fold", numFolds=config.folds, parallelism=4, seed=config.seed)
    cv_model = cv.fit(meta_in)
    grid_rows = [(float(c), i, float(m)) for i, (c, m) in enumerate(zip(config.c_grid, cv_model.avgMetrics))]

    from panelforge.learners.boosting import history_frame
    fold_results = [r for r in results if r.spec.fold is not None]
    history = history_frame(spark, fold_results)
    best = [(r.spec.learner if r.spec.fold is not None else f"{r.spec.learner}:full",
             r.spec.fold if r.spec.fold is not None else -1, r.best_iteration, r.last_iteration,
             float(r.history[r.best_iteration]["valid_kappa"] or 0.0)) for r in results]
    full_history = history_frame(spark, [r for r in results if r.spec.fold is None])
    model = StackModel(config, borders, forests, full, cv_model.bestModel, n_classes,
                       level2=level2.select(key, "label", "fold", *[f"p_{n}" for n in names]),
                       split=data.select(key, "label", "split", "fold"), history=history.unionByName(
                           full_history.withColumn("learner", F.concat("learner", F.lit(":full")))),
                       grid=grid_rows, best=best)
    return model


def balanced_meta_coefficients(model: StackModel) -> list[tuple]:
    """Rows ``(class, intercept, weight per level-2 input)`` of the meta-learner, classes as labelled."""
    coef = model.meta.coefficientMatrix.toArray()
    intercepts = model.meta.interceptVector.toArray()
    offset = model.config.label_offset
    return [(k - offset, float(intercepts[k]), *[float(v) for v in coef[k]]) for k in range(coef.shape[0])]
