"""Base-learner variations of the stack: a caller-supplied learner and a search of boosting settings."""

from __future__ import annotations

import hashlib
import json

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.learners import boosting as B
from panelforge.learners.logistic import BalancedLogistic, KappaEvaluator
from panelforge.learners.stack import CLASS, score_wide
from panelforge.learners.stacking import StackingClassifier, StackingModel
from panelforge.operators.metrics import cohen_kappa
from panelforge.plans import modelling
from panelforge.plans.modelling import KEY, split_assignment, stack_path, stored_features, trained_stack
from panelforge.plans.runs import TRAINING
from panelforge.sources.stored import materialize_once, path_exists


def custom_stack(spark: SparkSession, tables_dir: str, learners: tuple | None = None) -> StackingModel:
    """A stack of the caller's Spark ML classifiers on the training table, with the split and folds of the boosted stack.

    It is saved and reused for the same inputs and settings of the learners, and
    scores any feature table with ``transform``.
    """
    cfg = modelling.default_config()
    learners = learners or (RandomForestClassifier(numTrees=100, maxDepth=6, seed=cfg.seed),)
    # Ids of instances differ between runs; everything else that explains a learner is part of its identity.
    named = json.dumps([[type(x).__name__, *sorted(f"{p.name}={v}" for p, v in x.extractParamMap().items())] for x in learners])
    path = f"{stack_path(spark, tables_dir, cfg)}/custom/{hashlib.sha1(named.encode()).hexdigest()[:12]}"
    if not path_exists(spark, f"{path}/settings/_SUCCESS"):
        folds = split_assignment(spark, tables_dir, cfg).filter("split = 'train'").select(
            KEY, (F.col("label") + cfg.label_offset).cast("int").alias(CLASS), "fold")
        rows = stored_features(spark, tables_dir, TRAINING).join(folds, KEY)
        stack = StackingClassifier(learners, cfg.inputs, KEY, label=CLASS, folds=cfg.folds, c_grid=cfg.c_grid)
        stack.fit(rows).write().overwrite().save(path)
    return StackingModel.load(path)


def _meta_kappa(level2: DataFrame, test: DataFrame, columns: list[str], c_grid, folds: int) -> tuple[float, float, float]:
    """Tunes and fits the balanced meta-learner on ``level2``; returns (C, CV kappa, test kappa)."""
    feats = array_to_vector(F.concat(*[F.col(c) for c in columns]))
    est = BalancedLogistic(featuresCol="_meta", labelCol=CLASS)
    grid = ParamGridBuilder().addGrid(est.C, list(c_grid)).build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=KappaEvaluator(labelCol=CLASS),
                        foldCol="fold", numFolds=folds, parallelism=4)
    fitted = cv.fit(level2.withColumn("_meta", feats))
    best = max(range(len(grid)), key=lambda i: (fitted.avgMetrics[i], -i))
    scored = fitted.bestModel.transform(test.withColumn("_meta", feats))
    kappa = cohen_kappa(scored.withColumn("_p", F.col("prediction").cast("int")), CLASS, "_p").first()["kappa"]
    return float(c_grid[best]), float(fitted.avgMetrics[best]), float(kappa) if kappa is not None else None


def custom_learner_stack(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """How a caller-supplied Spark ML classifier does in the stack, in place of the boosted learners and beside them.

    One row per learner set: the chosen C, the meta-learner's cross-validated
    kappa and the test kappa.
    """
    model = trained_stack(spark, tables_dir)
    cfg = model.config
    custom = custom_stack(spark, tables_dir, None if classifier is None else (classifier,))
    level2 = model.level2.withColumnRenamed("label", CLASS).join(custom.level2.select(KEY, F.col("p_0").alias("p_custom")), KEY).checkpoint()
    test_keys = model.split.filter(F.col("split") == "test").select(KEY, F.col("label").alias(CLASS))
    test = stored_features(spark, tables_dir, TRAINING).join(test_keys, KEY)
    averaged = custom.level1(test).select(KEY, F.col("p_0").alias("p_custom"))
    test_level1 = model.fold_average(test, keep=(CLASS,)).join(averaged, KEY).checkpoint()
    boosted = [f"p_{n}" for n in model.learner_names]
    sets = {"custom": ["p_custom"], "+".join([*model.learner_names, "custom"]): [*boosted, "p_custom"]}
    out = [(name, *_meta_kappa(level2, test_level1, columns, cfg.c_grid, cfg.folds)) for name, columns in sets.items()]
    return spark.createDataFrame(out, "learners string, C double, cv_kappa double, test_kappa double")


SEARCH_GRID = ({"max_depth": 3}, {"max_depth": 5})


def base_learner_search(spark: SparkSession, tables_dir: str, learner: str = "a",
                        grid: tuple[dict, ...] = SEARCH_GRID, overwrite: bool = False) -> DataFrame:
    """Cross-validated grid search of one boosted learner's settings by out-of-fold kappa.

    Each grid point is fitted on the five folds (early-stopped on the valid
    rows, as in the stack); its score is the mean over folds of the kappa of
    the held-out fold's predictions. A point equal to the stack's own settings
    reuses the stack's fold fits; the others are trained together. The result
    is stored and reused for the same inputs and grid.
    """
    model = trained_stack(spark, tables_dir)
    cfg = model.config
    base = next(s for s in cfg.learners if s.name == learner)
    digest = hashlib.sha1(json.dumps([learner, list(grid)], sort_keys=True).encode()).hexdigest()[:12]
    path = f"{stack_path(spark, tables_dir, cfg)}/search/{digest}"

    def build() -> DataFrame:
        data = model.binned(stored_features(spark, tables_dir, TRAINING).join(
            model.split.select(KEY, F.col("label").alias("_label"), "split", "fold"), KEY)) \
            .select(KEY, F.col("_label").alias("label"), "bins", "split", "fold").checkpoint(eager=True)
        points = [B.with_settings(base, **g) for g in grid]
        new = [i for i, s in enumerate(points) if s != base]
        fits = [B.FitSpec(f"{learner}{i}", j, points[i]) for i in new for j in range(cfg.folds)]
        trained = B.train_concurrently(spark, data, fits, len(cfg.inputs), model.n_classes, key=KEY) if fits else []
        forests_by_point = {i: [None] * cfg.folds for i in new}
        for r in trained:
            i = int(r.spec.learner[len(learner):])
            forests_by_point[i][r.spec.fold] = B.Forest.from_trees(r.trees, r.spec.settings.max_depth,
                                                                   model.n_classes)
        train = data.filter(F.col("split") == "train")
        results = []
        for i, settings in enumerate(points):
            if i in forests_by_point:
                scored = score_wide(train, KEY, {"x": forests_by_point[i]}, mode="route", route="fold",
                                    keep=("label", "fold"), n_classes=model.n_classes)
                probs = "p_x"
            else:
                scored = model.level2
                probs = f"p_{learner}"
            pred = scored.select("fold", "label", (F.array_position(F.col(probs), F.array_max(F.col(probs))) - 1)
                                 .cast("int").alias("pred"))
            per_fold = [cohen_kappa(pred.filter(F.col("fold") == j), "label", "pred").first()["kappa"] or 0.0
                        for j in range(cfg.folds)]
            results.append((learner, i, json.dumps(grid[i], sort_keys=True), float(sum(per_fold) / len(per_fold))))
        best = max(range(len(results)), key=lambda i: (results[i][3], -i))
        table = [(*r, i == best) for i, r in enumerate(results)]
        return spark.createDataFrame(table, "learner string, grid_index int, settings string, "
                                            "mean_kappa double, best boolean")

    return materialize_once(spark, path, build, overwrite=overwrite)
