"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from panelforge.plans import delivery_queries as dq
from panelforge.plans import feature_queries as fq
from panelforge.plans import modelling as ml
from panelforge.plans import refresh
from panelforge.plans import reports as rp
from panelforge.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result

QUERIES = {**{n: getattr(fq, n) for n in dir(fq) if not n.startswith("_")},
           **{n: getattr(rp, n) for n in dir(rp) if not n.startswith("_")},
           **{n: getattr(dq, n) for n in ("snapshot_upsert", "panel_ingest", "quarantine_review", "tolerant_scan", "panel_stream_upsert",
                                          "behaviour_stream_totals", "delivery_volume_stream", "snapshot_history", "scoring_readiness_stream")},
           **{n: getattr(ml, n) for n in ("stratified_split", "stratified_folds")}, "feature_refresh": refresh.feature_refresh}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    result = QUERIES[name](spark, sf001).toPandas()
    expected = duckdb_result(sf001, SQL[name])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    result = QUERIES[name](spark, odd).toPandas()
    expected = duckdb_result(odd, SQL[name])
    assert_same_rows(result, expected)
