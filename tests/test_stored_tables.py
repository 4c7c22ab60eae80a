"""Stored panels and feature tables: later deliveries, interrupted writes and changed inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.operators.resolve import newest_candidates, resolve_snapshots
from panelforge.plans import delivery_queries, modelling
from panelforge.plans.runs import SCORING
from panelforge.plans.reference_sql import reference_sql
from panelforge.sources import ingest, stored
from panelforge.sources.tables import FEEDS, SCHEMAS, read_table
from tests.compare import assert_same_rows


@pytest.fixture()
def growing(spark, sf0001, tmp_path):
    """The tables as folders, with December and the latest restatements still to come; and a function that delivers them."""
    late = (F.col("month") == 12) | (F.col("loaded_at") > F.lit("2020-04-01").cast("timestamp_ntz"))
    for name in SCHEMAS:
        rows = read_table(spark, sf0001, name)
        feed = name in {f.table for f in FEEDS}
        (rows.filter(~late) if feed else rows).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    def deliver():
        for feed in FEEDS:
            read_table(spark, sf0001, feed.table).filter(late).write.mode("append").parquet(f"{tmp_path}/{feed.table}.parquet")

    return str(tmp_path), deliver


def _folder_result(folder: str, sql: str):
    """Reference SQL over tables that are folders of part files."""
    for name in SCHEMAS:
        sql = sql.replace(f"FROM {name}", f"FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    import duckdb
    return duckdb.connect().execute(sql).df()


def test_the_quarantine_holds_only_what_no_later_delivery_settled(spark, growing):
    folder, deliver = growing
    sql = reference_sql()["quarantine_review"]
    for step in (lambda: None, deliver):
        step()
        assert_same_rows(delivery_queries.quarantine_review(spark, folder).toPandas(), _folder_result(folder, sql))


def test_a_settled_conflict_leaves_the_quarantine(spark, tmp_path):
    path, day = f"{tmp_path}/deposit_snapshots.parquet", lambda d: dt.datetime(2019, 8, d)
    deliver = lambda *rows: spark.createDataFrame(rows, SCHEMAS["deposit_snapshots"]).coalesce(1).write.mode("append").parquet(path)
    out, feed = f"{tmp_path}/store", next(f for f in FEEDS if f.name == "deposit")
    deliver(("a", 7, 1.0, None, day(1)), ("a", 7, 1.0, 2.0, day(1)), ("b", 7, 1.0, 1.0, day(1)))
    ingest.ingest_feed(spark, str(tmp_path), feed, out)
    held = ingest.held_back(ingest.stored_quarantine(spark, feed, out), feed).collect()
    assert [tuple(r) for r in held] == [("deposit", 7, "a", "conflict", 2, day(1), "C2")]
    deliver(("a", 7, 3.0, 3.0, day(2)))
    ingest.ingest_feed(spark, str(tmp_path), feed, out)
    assert ingest.stored_quarantine(spark, feed, out).isEmpty() and ingest.stored_panel(spark, feed, out).count() == 2


def test_the_panel_survives_the_archiving_of_old_deliveries(spark, tmp_path):
    day, feed, out = lambda d: dt.datetime(2019, 8, d), next(f for f in FEEDS if f.name == "deposit"), f"{tmp_path}/store"
    first = [("a", 7, 1.0, 1.0, day(1)), ("b", 7, 2.0, 2.0, day(1)), ("b", 7, 2.0, 2.0, day(1)), ("c", 8, 3.0, 3.0, day(1))]
    second = [("b", 7, 5.0, 5.0, day(2)), ("a", 7, 0.0, 0.0, dt.datetime(2019, 7, 1))]
    for i, rows in enumerate([first, second]):  # the second folder no longer has the first delivery
        spark.createDataFrame(rows, SCHEMAS["deposit_snapshots"]).write.parquet(f"{tmp_path}/{i}/deposit_snapshots.parquet")
        report = ingest.ingest_feed(spark, f"{tmp_path}/{i}", feed, out, keep_archived=True)
    panel = {(r["cust_no"], r["month"]): r["C1"] for r in ingest.stored_panel(spark, feed, out).collect()}
    assert panel == {("a", 7): 1.0, ("b", 7): 5.0, ("c", 8): 3.0}
    assert {r["month"]: (r["rows_read"], r["exact_repeat"], r["superseded"], r["rows_kept"]) for r in report.collect()} == {7: (5, 1, 2, 2), 8: (1, 0, 0, 1)}


def test_feature_tables_are_built_once_and_again_for_new_content(spark, growing, monkeypatch):
    folder, deliver = growing
    built = []
    build = modelling.FE.feature_table_in_steps
    monkeypatch.setattr(modelling.FE, "feature_table_in_steps", lambda *a: built.append(1) or build(*a))
    first = modelling.stored_features(spark, folder, SCORING).count()
    assert modelling.stored_features(spark, folder, SCORING).count() == first and len(built) == 1
    deliver()
    assert modelling.stored_features(spark, folder, SCORING).exceptAll(build(spark, folder, SCORING)).isEmpty()
    assert len(built) == 2
    modelling.stored_features(spark, folder, SCORING, overwrite=True)
    assert len(built) == 3


def test_a_write_that_died_is_not_read(spark, tmp_path):
    table = f"{tmp_path}/t"
    assert stored.newest_version(spark, table) is None and stored.current_partitions(spark, table, "p") is None
    stored.write_version(spark.createDataFrame([(1, "a"), (2, "a")], "p int, v string"), table, ("p",))
    stored.write_version(spark.createDataFrame([(2, "b")], "p int, v string"), table, ("p",))
    (tmp_path / "t" / "version=0000000003" / "p=1").mkdir(parents=True)  # no _SUCCESS: its job died
    rows = stored.current_partitions(spark, table, "p").collect()
    assert {(r["p"], r["v"]) for r in rows} == {(1, "a"), (2, "b")}
    stored.write_version(spark.createDataFrame([(1, "c")], "p int, v string"), table, ("p",))
    assert [r["v"] for r in stored.current_partitions(spark, table, "p", [1]).collect()] == ["c"]


def test_two_candidates_stand_for_any_number_of_tied_rows(spark):
    rows = [("a", 1, v, 5) for v in (3.0, None, 7.0, 7.0)] + [("a", 1, 1.0, 4), ("b", 1, 2.0, 1), ("b", 1, 2.0, 1), (None, 1, 1.0, 1)]
    df = spark.createDataFrame(rows, "cust_no string, month int, v double, loaded_at int")
    kept = newest_candidates(df)
    assert sorted((r["cust_no"], r["v"]) for r in kept.fillna(-1.0).collect()) == [("a", -1.0), ("a", 7.0), ("b", 2.0)]
    later = kept.union(spark.createDataFrame([("a", 1, 9.0, 6)], df.schema))
    assert sorted((r["cust_no"], r["v"]) for r in resolve_snapshots(later).collect()) == [("a", 9.0), ("b", 2.0)]
