"""Boosting, scoring and the balanced meta-learner on small invented data with a planted class signal."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from panelforge.learners import boosting as B
from panelforge.learners.logistic import BalancedLogistic
from panelforge.learners.stack import score_wide
from panelforge.operators.metrics import cohen_kappa, kappa_from_confusion

N_FEATURES = 6


def _planted_rows(n=240, seed=3):
    """Invented binned rows: the class follows the bin of feature 0; a tenth of the labels are noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        bins = [rng.randint(0, 9) for _ in range(N_FEATURES)]
        label = 0 if bins[0] <= 3 else 1 if bins[0] <= 6 else 2
        if rng.random() < 0.1:
            label = rng.randint(0, 2)
        split = "valid" if i % 5 == 0 else "train"
        rows.append((f"c{i:04d}", label, bins, split, i % 3 if split == "train" else None))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    return spark.createDataFrame(_planted_rows(), "cust_no string, label int, bins array<int>, split string, fold int")


@pytest.fixture(scope="module")
def fitted(spark, planted):
    settings = B.with_settings(B.PRESET_B, max_depth=3, max_rounds=6, patience=100, learning_rate=0.3)
    fits = [B.FitSpec("b", j, settings) for j in range(3)] + [B.FitSpec("b", None, settings)]
    return B.train_concurrently(spark, planted, fits, N_FEATURES, 3, key="cust_no")


def test_history_has_every_round_and_bounded_metrics(fitted):
    for r in fitted:
        assert [h["iteration"] for h in r.history] == list(range(len(r.history)))
        assert all(-1 <= h["valid_kappa"] <= 1 and h["train_loss"] >= 0 for h in r.history)
        elapsed = [h["elapsed_ms"] for h in r.history]
        assert elapsed == sorted(elapsed)


def test_learner_beats_chance(fitted):
    full = next(r for r in fitted if r.spec.fold is None)
    assert full.history[full.best_iteration]["valid_kappa"] > 0.3


def test_numpy_scoring_routes_like_training(spark, planted, fitted):
    full = next(r for r in fitted if r.spec.fold is None)
    forest = B.Forest.from_trees(full.trees, 3, 3)
    train = planted.filter(F.col("split") == "train")
    scored = score_wide(train, "cust_no", {"x": [forest]}, mode="mean", keep=("label",), n_classes=3).toPandas()
    probs = np.stack(scored["p_x"].to_numpy())
    assert np.allclose(probs.sum(axis=1), 1.0)
    conf = np.zeros((3, 3))
    for y, p in zip(scored["label"], probs.argmax(axis=1)):
        conf[y, p] += 1
    assert kappa_from_confusion(conf) == pytest.approx(full.history[full.best_iteration]["train_kappa"])


def test_out_of_fold_rows_come_from_the_other_folds(spark, planted, fitted):
    forests = [None] * 3
    for r in fitted:
        if r.spec.fold is not None:
            forests[r.spec.fold] = B.Forest.from_trees(r.trees, 3, 3)
    train = planted.filter(F.col("split") == "train")
    oof = score_wide(train, "cust_no", {"b": forests}, mode="route", route="fold", keep=("label", "fold"),
                     n_classes=3)
    assert oof.count() == train.count() == oof.select("cust_no").distinct().count()


def test_fold_average_divisor(spark, planted):
    single = B.Forest(np.full((1, 1, 2), -1, dtype=np.int32), np.zeros((1, 1, 2), dtype=np.int32),
                      np.log(np.array([[[0.6, 0.3, 0.1], [0.6, 0.3, 0.1]]])))
    rows = planted.limit(3)
    mean = score_wide(rows, "cust_no", {"b": [single] * 5}, n_classes=3).first()["p_b"]
    old = score_wide(rows, "cust_no", {"b": [single] * 5}, divisor=3, n_classes=3).first()["p_b"]
    assert mean == pytest.approx([0.6, 0.3, 0.1])
    assert old == pytest.approx([1.0, 0.5, 1 / 6])


def test_balanced_logistic_fits_and_predicts(spark, planted):
    df = planted.select("label", array_to_vector(F.transform("bins", lambda b: b.cast("double"))).alias("features"))
    model = BalancedLogistic(C=1.0, featuresCol="features", labelCol="label").fit(df)
    scored = model.transform(df).withColumn("pred", F.col("prediction").cast("int"))
    assert cohen_kappa(scored, "label", "pred").first()["kappa"] > 0.3


def test_scoring_without_a_saved_stack_is_an_error(spark, sf0001):
    from panelforge.learners.stack import StackConfig
    from panelforge.plans import modelling

    never_saved = StackConfig(key="cust_no", inputs=modelling.MODEL_INPUTS, seed=987654321)
    with pytest.raises(FileNotFoundError):
        modelling.saved_stack(spark, sf0001, never_saved)


def test_fits_of_different_depths_score_like_training(spark, planted):
    shallow = B.with_settings(B.PRESET_A, max_depth=2, max_rounds=4, patience=100, min_child_rows=5)
    deep = B.with_settings(B.PRESET_B, max_depth=4, max_rounds=4, patience=100)
    fits = [B.FitSpec("a", None, shallow), B.FitSpec("b", None, deep)]
    results = B.train_concurrently(spark, planted, fits, N_FEATURES, 3, key="cust_no")
    train = planted.filter(F.col("split") == "train")
    for r in results:
        forest = B.Forest.from_trees(r.trees, r.spec.settings.max_depth, 3)
        scored = score_wide(train, "cust_no", {"x": [forest]}, keep=("label",), n_classes=3).toPandas()
        conf = np.zeros((3, 3))
        for y, p in zip(scored["label"], np.stack(scored["p_x"].to_numpy()).argmax(axis=1)):
            conf[y, p] += 1
        assert kappa_from_confusion(conf) == pytest.approx(r.history[r.best_iteration]["train_kappa"])


def test_growing_a_tree_copies_no_table_of_rows_and_features():
    rng = np.random.default_rng(5)
    bins = np.asfortranarray(rng.integers(0, 20, (20_000, 60)).astype(np.int16))
    g = rng.normal(size=(len(bins), 3))
    settings = B.with_settings(B.PRESET_B, max_depth=2, colsample=1.0)
    tracemalloc.start()
    try:
        tree, node = B.grow_tree(bins, g, np.ones_like(g), settings, 0)
        assert tracemalloc.get_traced_memory()[1] < bins.size * 8
    finally:
        tracemalloc.stop()
    assert len(tree.splits) == 2 and len(node) == len(bins)


def test_rows_are_scored_alike_in_any_number(monkeypatch):
    rng = np.random.default_rng(6)
    forest = B.Forest(rng.integers(-1, 4, (5, 3, 8)), rng.integers(0, 9, (5, 3, 8)), rng.normal(size=(5, 8, 3)))
    bins = rng.integers(0, 10, (23, 4))
    expected = np.zeros((23, 3))
    for i, row in enumerate(bins):
        for feat, thr, leaf in zip(forest.feat, forest.thr, forest.leaf):
            node = 0
            for level in range(3):
                node = 2 * node + int(feat[level, node] >= 0 and row[feat[level, node]] > thr[level, node])
            expected[i] += leaf[node]
    monkeypatch.setattr(B, "ROWS_AT_ONCE", 10)
    assert np.array_equal(forest.margins(bins), expected)
    assert forest.margins(bins[:0]).shape == (0, 3)


def test_equal_tests_of_many_trees_are_done_once():
    rng = np.random.default_rng(8)
    tree = rng.integers(-1, 4, (1, 9, 512)), rng.integers(0, 9, (1, 9, 512)), rng.normal(size=(1, 512, 3))
    one, many = B.Forest(*tree), B.Forest(*[np.repeat(part, 20, axis=0) for part in tree])
    assert len(many.tests[0]) == len(one.tests[0]) <= 4 * 9
    bins = rng.integers(0, 10, (150, 4))
    assert np.allclose(many.margins(bins), 20 * one.margins(bins))


def _tree_by_plain_search(bins, g, h, settings):
    """Splits per level, each node's found by trying every feature and bin on its own rows."""
    node, splits = np.zeros(len(bins), dtype=int), []
    worth = lambda a, b: (a ** 2 / (b + settings.l2)).sum()
    for _ in range(settings.max_depth):
        splits.append({})
        below = np.full(len(bins), -1)
        for here in np.unique(node[node >= 0]):
            rows, best = np.flatnonzero(node == here), (1e-12, None)
            for f in range(bins.shape[1]):
                for b in np.unique(bins[rows, f])[:-1]:
                    left = rows[bins[rows, f] <= b]
                    right = np.setdiff1d(rows, left)
                    gain = worth(g[left].sum(0), h[left].sum(0)) + worth(g[right].sum(0), h[right].sum(0)) - worth(g[rows].sum(0), h[rows].sum(0))
                    if min(len(left), len(right)) >= settings.min_child_rows and gain > best[0]:
                        best = gain, (f, int(b))
            if best[1]:
                splits[-1][int(here)] = best[1]
                below[rows] = 2 * here + (bins[rows, best[1][0]] > best[1][1])
        node = below
    return splits


def test_a_tree_sums_only_the_smaller_of_two_siblings(monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 12, (3000, 20)).astype(np.int16)
    g = rng.normal(size=(3000, 3)) + (bins[:, :3] > 9) + (bins[:, 3:6] > 10)
    h = rng.uniform(0.1, 0.25, (3000, 3))
    settings = B.BoostingSettings("a", max_depth=4, learning_rate=0.1, min_child_rows=20)
    summed, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest, **named: summed.append(len(x)) or count(x, *rest, **named))
    tree, _ = B.grow_tree(bins, g, h, settings, 0)
    monkeypatch.undo()
    assert tree.splits == _tree_by_plain_search(bins, g, h, settings)
    every_row = bins.size * 7 * settings.max_depth
    assert sum(summed) < 0.75 * every_row
