"""Hand-worked cases for the panel operators, scalar rules, resolution, metrics and sampling.

All rows here are small invented examples built by the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from panelforge.functions import columns as C
from panelforge.learners.boosting import EarlyStopping
from panelforge.operators.metrics import balanced_weights, cohen_kappa, kappa_from_confusion
from panelforge.operators.resolve import resolve_snapshots
from panelforge.operators.sampling import stratified_folds, three_way_split
from panelforge.plans.features import asset_block

ASSET_COLS = "cust_no string, period int, X1 double, X2 double, X3 double, X4 double, X5 double, " \
             "X6 double, X7 double, X8 double"


def _asset_rows():
    # (customer, period, X1, X3, X7); the other components are 0.
    cells = [
        ("A", 9, 100, 50, 10), ("A", 10, 100, 60, 20), ("A", 11, 110, 70, 20), ("A", 12, 120, 100, 55),
        ("B", 10, 10, 0, 0), ("B", 12, 40, 0, 0),
        ("C", 12, 0, 0, 0),
        ("D", 10, 1, 1, 1), ("D", 11, 2, 2, 2),
        ("E", 10, 10, 5, 1), ("E", 11, 10, None, 4), ("E", 12, 10, 7, 9),
        ("F", 12, -5, 0, 5),
    ]
    return [(c, p, float(x1), 0.0, None if x3 is None else float(x3), 0.0, 0.0, 0.0, float(x7), 0.0)
            for c, p, x1, x3, x7 in cells]


@pytest.fixture(scope="module")
def assets(spark):
    out = asset_block(spark.createDataFrame(_asset_rows(), ASSET_COLS)).toPandas().set_index("cust_no")
    return out


def test_asset_rows_are_customers_with_a_latest_row(assets):
    assert sorted(assets.index) == ["A", "B", "C", "E", "F"]


@pytest.mark.parametrize("column, expected", [
    ("total_assets", {"A": 220, "B": 40, "C": 0, "E": 17, "F": -5}),
    ("debt_ratio", {"A": 0.2, "B": 0.0, "C": None, "E": 0.346154, "F": None}),
    ("total_assets_last_two_diff", {"A": 40, "B": None, "C": None, "E": None, "F": None}),
    ("total_assets_start_end_diff", {"A": 60, "B": 30, "C": None, "E": 2, "F": None}),
    ("total_assets_quarter_diff", {"A": 70, "B": None, "C": None, "E": None, "F": None}),
    ("total_assets_mean", {"A": 186.666667, "B": 25, "C": 0, "E": 16, "F": -5}),
    ("total_assets_std", {"A": 30.550505, "B": 21.213203, "C": None, "E": 1.414214, "F": None}),
    ("total_assets_consist_diff_mean", {"A": 30, "B": 30, "C": None, "E": None, "F": None}),
    ("total_assets_consist_diff_std", {"A": 14.142136, "B": None, "C": None, "E": None, "F": None}),
    ("X7_consist_diff_mean", {"A": 17.5, "B": 0, "C": None, "E": None, "F": None}),
])
def test_hand_worked_asset_features(assets, column, expected):
    for cust, value in expected.items():
        got = assets.loc[cust, column]
        if value is None:
            assert got is None or (isinstance(got, float) and math.isnan(got)), (cust, column, got)
        else:
            assert got == pytest.approx(value, abs=1e-6), (cust, column, got)


def test_ungated_steps_keep_a_valid_debt_step(spark):
    panel = spark.createDataFrame(_asset_rows(), ASSET_COLS)
    out = asset_block(panel, gate=None).filter("cust_no = 'E'").first()
    assert out["X7_consist_diff_mean"] == pytest.approx(4.0)


def test_period_rollover(spark):
    df = spark.createDataFrame([(7,), (12,), (1,), (6,)], "month int")
    assert [r[0] for r in df.select(C.period_of_month("month")).collect()] == [7, 12, 13, 18]


def test_whole_days_round_down_on_exact_time(spark):
    end = dt.datetime(2020, 1, 1)
    times = [dt.datetime(2019, 12, 1), dt.datetime(2019, 12, 31, 18), dt.datetime(2020, 1, 1, 6), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(C.whole_days_until("t", end)).collect()] == [31, 0, -1, None]


def test_milestone_validity_bounds(spark):
    end = dt.datetime(2020, 1, 1)
    times = [dt.datetime(2015, 3, 27), dt.datetime(2015, 3, 28), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 6)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    valid = C.valid_between("t", C.EARLIEST_VALID_DATE, end)
    assert [r[0] for r in df.select(C.whole_days_until(valid, end)).collect()] == [None, 1740, 0, None]


def test_age_bands_are_closed_on_the_right(spark):
    ages = [0, 1, 17, 18, 29, 30, 59, 60, 100, 101, -3, None]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r[0] for r in df.select(C.age_band("a")).collect()]
    assert got == [None, 1, 1, 2, 2, 3, 5, 6, 6, None, None, None]


def test_codes_match_exact_text(spark):
    # Invented profile texts, including spacing variants.
    df = spark.createDataFrame([("男性", "钻石"), ("女性 ", "黄金"), (None, "VIP"), ("女性", None)], "s string, t string")
    got = [(r[0], r[1]) for r in df.select(C.sex_code("s"), C.tier_code("t")).collect()]
    assert got == [(1, 3), (None, 1), (None, None), (0, None)]


def test_argmax_takes_the_lowest_class_on_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.1, 0.2, 0.7],)], "p array<double>")
    assert [r[0] for r in df.select(C.argmax_class("p")).collect()] == [0, 2]


# Snapshot resolution --------------------------------------------------------------

RESOLVE_COLS = "cust_no string, month int, X double, loaded_at timestamp_ntz"
T1, T2 = dt.datetime(2019, 8, 1), dt.datetime(2019, 8, 5)


def _deliveries():
    return [
        ("a", 7, 1.0, T1), ("a", 7, 2.0, T2),            # restated later: 2.0 wins
        ("b", 7, 1.0, T1), ("b", 7, 1.0, T1),            # exact copies count once
        ("c", 7, 1.0, T2), ("c", 7, 3.0, T2),            # tie of different rows: dropped
        ("d", 7, None, T2), ("d", 7, 5.0, T1),           # the newest row wins even when null
        (None, 7, 9.0, T2),                              # null key: dropped
        ("e", 7, None, T2), ("e", 7, None, T2),          # copies with nulls are still copies
    ]


def test_resolution_rules(spark):
    out = resolve_snapshots(spark.createDataFrame(_deliveries(), RESOLVE_COLS))
    got = {r["cust_no"]: r["X"] for r in out.collect()}
    assert got == {"a": 2.0, "b": 1.0, "d": None, "e": None}


def test_resolution_ignores_order_and_is_idempotent(spark):
    rows = _deliveries()
    random.Random(7).shuffle(rows)
    once = resolve_snapshots(spark.createDataFrame(rows, RESOLVE_COLS).repartition(3))
    twice = resolve_snapshots(once)
    base = resolve_snapshots(spark.createDataFrame(_deliveries(), RESOLVE_COLS))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, base.collect()), key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_older_rows_never_change_a_winner(spark):
    extra = _deliveries() + [("a", 7, 7.0, dt.datetime(2019, 7, 1))]
    out = resolve_snapshots(spark.createDataFrame(extra, RESOLVE_COLS))
    assert {r["cust_no"]: r["X"] for r in out.collect()}["a"] == 2.0


# Metrics --------------------------------------------------------------------------

def _pairs_from_confusion(rows):
    pairs = []
    for t, row in enumerate(rows):
        for p, n in enumerate(row):
            pairs += [(t, p)] * n
    return pairs


def test_kappa_hand_worked(spark):
    pairs = _pairs_from_confusion([[4, 1, 0], [1, 2, 1], [0, 1, 5]])
    df = spark.createDataFrame(pairs, "t int, p int")
    row = cohen_kappa(df, "t", "p").first()
    assert (row["n"], row["agree"]) == (15, 11)
    assert row["kappa"] == pytest.approx(88 / 148)
    assert cohen_kappa(df, "p", "t").first()["kappa"] == pytest.approx(88 / 148)
    assert kappa_from_confusion([[4, 1, 0], [1, 2, 1], [0, 1, 5]]) == pytest.approx(88 / 148)


def test_kappa_of_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "t int, p int")
    assert cohen_kappa(df, "t", "p").first()["kappa"] is None


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 2 + [(1,)] * 4 + [(2,)] * 6, "y int")
    got = {r["y"]: r["weight"] for r in balanced_weights(df, "y").collect()}
    assert got == pytest.approx({0: 2.0, 1: 1.0, 2: 2 / 3})


# Sampling -------------------------------------------------------------------------

def test_split_sizes_per_class(spark):
    rows = [(f"k{c}-{i}", c) for c in range(3) for i in range(100)]
    df = three_way_split(spark.createDataFrame(rows, "key string, y int"), "y", "key", 2022)
    counts = {(r["y"], r["split"]): r["count"] for r in df.groupBy("y", "split").count().collect()}
    for c in range(3):
        assert (counts[(c, "train")], counts[(c, "valid")], counts[(c, "test")]) == (49, 21, 30)


def test_split_ignores_row_order(spark):
    rows = [(f"k{i}", i % 3) for i in range(301)]
    a = three_way_split(spark.createDataFrame(rows, "key string, y int"), "y", "key", 2022)
    random.Random(1).shuffle(rows)
    b = three_way_split(spark.createDataFrame(rows, "key string, y int").repartition(5), "y", "key", 2022)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_fold_sizes_differ_by_at_most_one(spark):
    rows = [(f"k{i}", i % 3) for i in range(103)]
    df = stratified_folds(spark.createDataFrame(rows, "key string, y int"), "y", "key", 2022)
    sizes = df.groupBy("y", "fold").count().collect()
    by_class: dict[int, list[int]] = {}
    for r in sizes:
        by_class.setdefault(r["y"], []).append(r["count"])
    for c, s in by_class.items():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_early_stopping_keeps_the_first_best_round():
    stop = EarlyStopping(patience=2, max_rounds=100)
    kappas = [0.1, 0.3, 0.3, 0.2, 0.9]
    went_on = []
    for rnd, k in enumerate(kappas):
        went_on.append(stop.update(rnd, k))
        if not went_on[-1]:
            break
    assert stop.last_round == 3 and stop.best_round == 1
