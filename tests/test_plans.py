"""Plan checks of the feature tables: no Python UDFs, windows partitioned by customer, filters at the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelforge.plans import feature_queries, modelling
from panelforge.plans.features import feature_table, feature_table_in_steps
from panelforge.plans.runs import SCORING, TRAINING


@pytest.fixture(scope="module", params=[TRAINING, SCORING], ids=lambda r: r.name)
def plan(request, spark, sf0001):
    df = feature_table(spark, sf0001, request.param)
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_feature_plans(plan):
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)


def test_every_window_is_partitioned_by_customer(plan):
    specs = re.findall(r"windowspecdefinition\(([^,]+),", plan)
    assert specs and all(s.startswith("cust_no") for s in specs)


def test_feed_scans_push_month_filters(plan):
    scans = [line for line in plan.splitlines() if "snapshots.parquet" in line]
    assert scans and all("PushedFilters" in line and "month" in line for line in scans)


def test_unused_milestone_text_is_not_read(plan):
    reads = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert reads and not any(re.search(r"\bE(3|7|8|9|11|12|13):", r) for r in reads)


def test_stored_blocks_join_without_a_shuffle(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = modelling.wide_join(spark, sf0001)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 6 and "Exchange" not in plan
        fresh = feature_queries.training_features(spark, sf0001)
        rounded = lambda t: t.withColumns({c: F.round(c, 6) for c, kind in t.dtypes if kind == "double"})
        assert joined.columns == fresh.columns and joined.count() == fresh.count() and rounded(joined).exceptAll(rounded(fresh)).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_steps_of_large_tables_sort_few_inputs_at_once(spark, sf0001):
    """A task holds all rows that its sorts and joins work on, so steps over every feed at once need much memory."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = feature_table_in_steps(spark, sf0001, TRAINING)
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 6 and "Aggregate" not in plan and "Window" not in plan
        fresh = feature_table(spark, sf0001, TRAINING)
        rounded = lambda t: t.withColumns({c: F.round(c, 6) for c, kind in t.dtypes if kind == "double"})
        assert table.dtypes == fresh.dtypes and table.count() == fresh.count() and rounded(table).exceptAll(rounded(fresh)).isEmpty()
        coverage = feature_queries.block_coverage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in coverage and "Union" in coverage
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
