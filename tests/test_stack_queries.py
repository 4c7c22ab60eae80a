"""The modelling queries on one small stack: who scores whom, the meta-learner's optimum, saving and shuffling."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.sql import functions as F

from panelforge.learners import stack as stack_module
from panelforge.learners.boosting import PRESET_A, PRESET_B, with_settings
from panelforge.learners.stack import CLASS, StackConfig, score_wide
from panelforge.operators.metrics import log_loss_term
from panelforge.plans import features as FE
from panelforge.plans import learner_queries, reasons
from panelforge.plans import modelling as ml
from panelforge.plans.runs import SCORING, TRAINING

INPUTS = ("B1_sum", "total_assets", "X7", "C1", "label_pre_q", "I2", "E1_diff", "turnover_6m_mean")
SMALL = StackConfig(key=ml.KEY, inputs=INPUTS, learners=(with_settings(PRESET_A, max_rounds=8, max_depth=3, max_leaves=8), with_settings(PRESET_B, max_rounds=8, max_depth=3)))


@pytest.fixture(scope="module")
def tables(sf001):
    patch = pytest.MonkeyPatch()
    patch.setattr(ml, "default_config", lambda: SMALL)
    patch.setattr(ml, "PRESET_A", SMALL.learners[0])
    yield sf001
    patch.undo()


@pytest.fixture(scope="module")
def stack(spark, tables):
    return ml.trained_stack(spark, tables, overwrite=True)


def _probabilities(rows) -> np.ndarray:
    return np.array([[r["p_m1"], r["p_0"], r["p_1"]] for r in rows])


def test_each_training_row_is_scored_by_the_model_of_its_own_fold(spark, tables, stack):
    rows = ml.out_of_fold(spark, tables).collect()
    train = {r[ml.KEY]: r["fold"] for r in ml.stratified_folds(spark, tables).collect()}
    assert sorted((r[ml.KEY], r["learner"]) for r in rows) == sorted((k, n) for k in train for n in "ab")
    assert all(r["fold"] == train[r[ml.KEY]] for r in rows) and np.allclose(_probabilities(rows).sum(axis=1), 1)
    table = ml.stored_features(spark, tables, TRAINING).join(stack.split.filter("fold = 2").select(ml.KEY), ml.KEY)
    alone = {r[ml.KEY]: r["p_a"] for r in score_wide(stack.binned(table), ml.KEY, {"a": [stack.forests["a"][2]]}).collect()}
    assert alone and all(np.allclose(_probabilities([r])[0], alone[r[ml.KEY]]) for r in rows if r["fold"] == 2 and r["learner"] == "a")


def test_meta_learner_is_at_its_optimum(spark, tables, stack):
    grid = ml.grid_search(spark, tables).collect()
    best = next(r for r in grid if r["best"])
    assert [r["C"] for r in grid] == [1.0, 2.0, 4.0, 0.5] and best["mean_kappa"] == max(r["mean_kappa"] for r in grid)
    level2 = stack.level2.collect()
    x, y = np.array([[*r["p_a"], *r["p_b"]] for r in level2]), np.array([r["label"] for r in level2])
    found = sorted(ml.balanced_logistic(spark, tables).collect(), key=lambda r: r["class"])
    weights, start = np.array([r[2:] for r in found]), np.array([r["intercept"] for r in found])
    margin = x @ weights.T + start
    p = np.exp(margin - margin.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    balance = len(y) / (3 * np.bincount(y))[y]
    wrong = (p - np.eye(3)[y]) * balance[:, None]
    assert np.abs(best["C"] * wrong.T @ x + weights).max() < 0.01 * len(y) ** 0.5 and np.abs(wrong.sum(axis=0)).max() < 0.05


def test_scores_and_figures_agree(spark, tables, stack):
    sizes = ml.stack_train_evaluate(spark, tables).first()
    quality = ml.stack_logloss(spark, tables).first()
    assert quality["n_test"] == sizes["n_test"] and quality["kappa"] == sizes["test_kappa"] and 0 < quality["logloss"]
    test = ml._test_rows(spark, tables, stack)
    scored = stack.predict(test, keep=(CLASS,)).collect()
    assert quality["logloss"] == pytest.approx(-np.mean([np.log(r["probability"][r[CLASS]]) for r in scored]))
    for boosted in (ml.boosted_a, ml.boosted_b):
        rows = boosted(spark, tables).collect()
        assert len(rows) == sizes["n_test"] and [r["pred"] + 1 for r in rows] == _probabilities(rows).argmax(axis=1).tolist()
    customers = ml.stored_features(spark, tables, SCORING).count()
    average = ml.fold_average(spark, tables).collect()
    assert len(average) == 2 * customers and np.allclose(_probabilities(average).sum(axis=1), 1)
    predicted = ml.stack_batch_score(spark, tables)
    assert predicted.count() == customers and {r[0] for r in predicted.select("pred").distinct().collect()} <= {-1, 0, 1}
    assert ml.predicted_transitions(spark, tables).agg(F.sum("n")).first()[0] == customers
    assert ml.train_or_score(spark, tables).filter("mode = 'score'").count() == customers


def test_histories_show_where_training_stopped(spark, tables, stack):
    rounds = ml.boosting_history(spark, tables).groupBy("learner", "fold").agg(F.max("iteration").alias("last"), F.max("valid_kappa").alias("best"))
    last = {(r["learner"], r["fold"]): r for r in rounds.collect()}
    kept = ml.best_iteration(spark, tables).collect()
    assert len(kept) == len(last) == 10
    assert all(last[r["learner"], r["fold"]]["last"] == r["last_iteration"] >= r["best_iteration"] for r in kept)
    assert all(last[r["learner"], r["fold"]]["best"] == pytest.approx(r["best_kappa"]) for r in kept)
    metrics = {r["metric"]: r for r in ml.iteration_metric(spark, tables).collect()}
    full = next(b for b in stack.best if b[0] == "a:full")
    assert metrics["kappa"]["best_iteration"] == full[2] and not metrics["logloss"]["higher_is_better"]


def test_a_damaged_save_is_noticed(spark, tables, stack, monkeypatch):
    rows = ml.model_roundtrip(spark, tables).collect()
    assert rows and all(r["pred_saved"] == r["pred_loaded"] is not None for r in rows)
    load = ml.StackModel.load

    def damaged(*args):
        model = load(*args)
        model.level2 = model.level2.withColumn("fold", F.lit(0))
        return model

    monkeypatch.setattr(ml.StackModel, "load", damaged)
    with pytest.raises(ValueError, match="level-2"):
        ml.model_roundtrip(spark, tables)


def test_training_builds_no_table_to_score(spark, tables, stack, monkeypatch):
    built = []
    features = ml.stored_features
    monkeypatch.setattr(ml, "stored_features", lambda spark, tables_dir, run, *rest: built.append(run) or features(spark, tables_dir, run, *rest))
    ml.trained_stack(spark, tables, overwrite=True)
    assert built == [TRAINING]


def test_rows_are_split_without_moving_their_inputs(spark, monkeypatch):
    """The rows are made up; some share a key, and each is still split and binned once."""
    ranked = []
    split = stack_module.three_way_split
    monkeypatch.setattr(stack_module, "three_way_split", lambda rows, *rest, **named: ranked.append(rows.columns) or split(rows, *rest, **named))
    rows = spark.range(600).select(
        F.concat(F.lit("c"), F.col("id") % 590).alias(ml.KEY), F.lit("Q4").alias("quarter"), (F.col("id") % 3 - 1).cast("int").alias("label"),
        *[F.col("id").cast("double").alias(c) for c in INPUTS])
    model = stack_module.fit_stack(spark, rows, SMALL, log=lambda m: None)
    assert not set(INPUTS) & set(ranked[0])
    assert {r["split"]: r["count"] for r in model.split.groupBy("split").count().collect()} == {"train": 294, "valid": 126, "test": 180}


def test_test_rows_are_scored_once(spark, tables, stack):
    plan = ml.stack_logloss(spark, tables)._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan


def test_inputs_are_read_again_only_when_they_change(spark, sf0001, tmp_path, monkeypatch):
    for name in ml.INPUT_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    reads = []
    content = ml._content_identity
    monkeypatch.setattr(ml, "_content_identity", lambda *args: reads.append(args) or content(*args))
    first = ml.input_identity(spark, str(tmp_path))
    assert ml.input_identity(spark, str(tmp_path)) == first and len(reads) == 1
    labels = spark.read.parquet(f"{sf0001}/quarter_labels.parquet")
    labels.limit(1).write.mode("append").parquet(f"{tmp_path}/quarter_labels.parquet")
    assert ml.input_identity(spark, str(tmp_path)) != first and len(reads) == 2


def test_importance_shuffles_one_input_at_a_time(spark, tables, stack):
    ranked = ml.input_importance(spark, tables).orderBy("rank").collect()
    assert {r["feature"] for r in ranked} == set(INPUTS) and [r["rank"] for r in ranked] == list(range(1, 9))
    assert {r["base_kappa"] for r in ranked} == {ml.stack_train_evaluate(spark, tables).first()["test_kappa"]}
    assert all(r["kappa_drop"] == r["base_kappa"] - r["shuffled_kappa"] for r in ranked) and ranked[0]["kappa_drop"] > 0
    rows = spark.createDataFrame([(f"c{i}", [i, 7]) for i in range(500)], "k string, bins array<int>")
    results = []
    for parts in (1, 7):
        by_input = {}
        for r in ml.shuffled_inputs(rows.repartition(parts), "k", 1, ("x", "constant")).collect():
            by_input.setdefault(r["input"], {})[int(r["k"][1:])] = r["bins"]
        assert all(b == [i, 7] for name in (None, "constant") for i, b in by_input[name].items())
        moved = {i: b[0] for i, b in by_input["x"].items()}
        assert sorted(moved.values()) == sorted(moved) == list(range(500)) and all(i != v for i, v in moved.items())
        assert abs(np.corrcoef(list(moved), list(moved.values()))[0, 1]) < 0.2
        results.append(moved)
    assert results[0] == results[1]


def test_reasons_are_the_predictions_without_a_block(spark, tables, stack):
    customers = ml.stored_features(spark, tables, SCORING)
    rows = {(r[ml.KEY], r["block"]): r for r in reasons.prediction_reasons(spark, tables).collect()}
    predicted = {r[ml.KEY]: r for r in stack.predict(customers).collect()}
    assert len(rows) == 6 * len(predicted)
    for block, columns in reasons.BLOCKS.items():
        changed = customers.withColumns({c: F.lit(FE.ABSENT_VALUES.get(c)).cast(customers.schema[c].dataType) for c in columns})
        for r in stack.predict(changed).collect():
            found, whole = rows[r[ml.KEY], block], predicted[r[ml.KEY]]
            assert found["pred"] == whole["class_index"] - 1 and found["p_pred"] == pytest.approx(max(whole["probability"]))
            assert found["p_without"] == pytest.approx(r["probability"][whole["class_index"]]) and found["support"] == found["p_pred"] - found["p_without"]
    order = list(reasons.BLOCKS)
    for key in list(predicted)[:200]:
        mine = sorted((rows[key, b] for b in order), key=lambda r: (-r["support"], order.index(r["block"])))
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5, 6]


LOAD_AND_SCORE = """
import sys
from panelforge.learners.stacking import StackingModel
from panelforge.session import local_session
spark = local_session(cores=2, shuffle_partitions=2, driver_memory="2g")
scored = StackingModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2]))
scored.select("cust_no", "prediction", "probability").write.parquet(sys.argv[3])
"""


def test_a_stack_of_any_classifiers_is_saved_and_scores_in_a_new_session(spark, tables, tmp_path):
    learners = (RandomForestClassifier(numTrees=5, maxDepth=3, seed=1), NaiveBayes())
    model = learner_queries.custom_stack(spark, tables, learners)
    assert len(model.models) == 2 and model.level2.count() == ml.stratified_folds(spark, tables).count()
    customers = ml.stored_features(spark, tables, SCORING)
    model.write().save(f"{tmp_path}/stack")
    customers.write.parquet(f"{tmp_path}/customers")
    done = subprocess.run([sys.executable, "-c", LOAD_AND_SCORE, *[f"{tmp_path}/{x}" for x in ("stack", "customers", "scored")]], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    there = {r[ml.KEY]: r for r in spark.read.parquet(f"{tmp_path}/scored").collect()}
    here = model.transform(customers)
    assert here.columns == [*customers.columns, "probability", "prediction"] and len(there) == customers.count()
    for r in here.collect():
        assert r["prediction"] == there[r[ml.KEY]]["prediction"] and np.allclose(r["probability"], there[r[ml.KEY]]["probability"]) and np.isclose(sum(r["probability"]), 1)
    figures = learner_queries.custom_learner_stack(spark, tables, learners[0]).collect()
    assert [r["learners"] for r in figures] == ["custom", "a+b+custom"] and all(r["test_kappa"] > 0 for r in figures)


def test_log_loss_of_a_hand_worked_case(spark):
    rows = spark.createDataFrame([([0.5, 0.25, 0.25], 0), ([0.0, 1.0, 0.0], 1), ([1.0, 0.0, 0.0], 2)], "p array<double>, y int")
    got = [r[0] for r in rows.select(log_loss_term("p", "y")).collect()]
    assert got == pytest.approx([np.log(2), 0, -np.log(1e-15)])


def test_profiles_describe_the_stored_tables(spark, tables):
    train, score = (ml.stored_features(spark, tables, run).toPandas() for run in (TRAINING, SCORING))
    nulls = {r["column"]: (r["rows"], r["nulls"]) for r in ml.feature_null_profile(spark, tables).collect()}
    assert nulls == {c: (len(train), int(train[c].isna().sum())) for c in train.columns if c != ml.KEY}
    for r in ml.feature_drift(spark, tables).collect():
        for side, table in (("train", train), ("score", score)):
            column = table[r["feature"]].astype(float)
            assert (r[f"{side}_rows"], r[f"{side}_nulls"]) == (len(table), int(column.isna().sum()))
            assert r[f"{side}_mean"] == pytest.approx(column.mean()) if column.notna().any() else r[f"{side}_mean"] is None
    keys = {r[ml.KEY] for r in ml.stratified_folds(spark, tables).collect()}
    values = np.sort(train[train[ml.KEY].isin(keys)]["B1_sum"].dropna().astype(float))
    borders = {round(r["q"], 2): r["value"] for r in ml.feature_quantile_borders(spark, tables).filter("feature = 'B1_sum'").collect()}
    assert len(borders) == 99 and all(np.searchsorted(values, v) <= q * len(values) + 1 and np.searchsorted(values, v, "right") >= q * len(values) - 1 for q, v in borders.items())
