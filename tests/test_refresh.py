"""The refreshed feature table equals one built anew, and unchanged customers are left alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.plans import refresh
from panelforge.plans.features import KEY, Tables, feature_table
from panelforge.plans.runs import SCORING


@pytest.mark.parametrize("until", [refresh.STORED_UNTIL, dt.datetime(2020, 3, 20)])
def test_refreshed_table_equals_one_built_anew(spark, sf0001, tmp_path, until, monkeypatch):
    before, after, path = Tables(spark, sf0001, until), Tables(spark, sf0001), str(tmp_path)
    refresh.store_features(before, SCORING, path)
    built = []
    build = refresh.feature_blocks
    monkeypatch.setattr(refresh, "feature_blocks", lambda tables, *a: built.append(tables) or build(tables, *a))
    changed = refresh.refresh_features(before, after, SCORING, path)
    fresh = feature_table(spark, sf0001, SCORING)
    stored = refresh.stored_table(spark, path).select(*fresh.columns)
    rounded = lambda t: t.withColumns({c: F.round(c, 6) for c, kind in t.dtypes if kind == "double"})
    assert rounded(stored).exceptAll(rounded(fresh)).isEmpty() and stored.count() == fresh.count()
    if until == refresh.STORED_UNTIL:  # the latest period stays, so only changed customers are computed
        computed = {r[0] for r in built[0].quarter_rosters.select(KEY).distinct().collect()}
        assert len(built) == 1 and computed == {r[0] for r in changed.collect()} and 0 < len(computed) < fresh.count()
        assert refresh.refresh_features(Tables(spark, sf0001, dt.datetime(2030, 1, 1)), after, SCORING, path).isEmpty() and len(built) == 1
