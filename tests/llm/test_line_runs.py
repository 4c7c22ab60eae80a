"""Removal of repeated lines against a brute-force version, in one and in several deliveries."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from panelforge.llm import line_runs
from panelforge.llm.line_runs import LineRuns, kept_lines, line_key, remove_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, dropped string, _id string, at int, line int"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def brute_force(rows: list[tuple], earlier: dict[str, int]) -> list[str | None]:
    """The texts after one delivery; ``earlier`` collects who holds each line."""
    own: dict[str, int] = {}
    for doc_id, text in rows:
        if doc_id is not None and text is not None:
            for k in map(key, text.split("\n")):
                if len(k) >= 10 and k not in earlier:
                    own[k] = min(own.get(k, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        if doc_id is None or text is None:
            out.append(text)
            continue
        out.append("\n".join(x for x in text.split("\n") if len(key(x)) < 10 or own.get(key(x)) == doc_id))
    earlier |= own
    return out


def _deliveries() -> list[list[tuple]]:
    """Invented lines that many documents share, in any case and spacing, with repeated rows and ids, nulls and blanks."""
    rng = random.Random(2)
    lines = [f"shared line number {i}" for i in range(30)] + ["ÉCOLE ouverte à tous", "école ouverte à tous", "exactly 10", "only nine", "", "  ", "  odd separator  "]
    parts = []
    for d in range(5):
        rows: list[tuple] = []
        for i in range(40):
            text = "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(lines)) + rng.choice(["", "\r", "  "])
                             for _ in range(rng.randrange(1, 12))) + "\n" * rng.randrange(3)
            rows.append((rng.randrange(200), text))
        rows += [rows[0], (rows[1][0], "a text of its own under an id that is there twice"), (None, rows[2][1]), (7, None), (8, "")]
        parts.append(rows)
    return parts


def test_deliveries_match_brute_force(spark, tmp_path):
    earlier: dict[str, int] = {}
    for rows in [*_deliveries(), []]:
        docs = spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows], SCHEMA)
        out, name = remove_repeated_lines(docs, str(tmp_path / "index"))
        got = out.select("doc_id", "text", "dropped", "_id").collect()
        want = [(doc_id, text, "x", "y") for (doc_id, _), text in zip(rows, brute_force(rows, earlier))]
        order = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")
        assert sorted(map(tuple, got), key=order) == sorted(want, key=order) and name not in SCHEMA.split()
    index = LineRuns(spark, str(tmp_path / "index"))
    assert sorted(level for _, level, _ in index.live) == [1, 2]  # six deliveries: four merged twice, two once
    held = [r for run in index.live for r in index._open(run).collect()]
    assert len(held) == len({(r["h1"], r["h2"]) for r in held}) == len(earlier)


def test_runs_are_neither_shuffled_to_compare_nor_to_merge(spark, tmp_path, monkeypatch):
    index = LineRuns(spark, str(tmp_path / "index"))
    hashed = lambda a, b: spark.range(a, b).select(F.xxhash64("id").alias("h1"), F.xxhash64(F.lit(1), "id").alias("h2"), F.col("id").alias("owner"))
    plans = []
    write = line_runs.write_bucketed

    def watched(rows, path, keys, buckets, dealt=False):
        plans.append((dealt, rows._jdf.queryExecution().executedPlan().toString()))
        write(rows, path, keys, buckets, dealt)

    monkeypatch.setattr(line_runs, "write_bucketed", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [index.add(hashed(a, b)).count() for a, b in ((0, 100), (50, 150), (140, 160), (0, 200))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sizes == [100, 50, 10, 40]
    merges = [plan for dealt, plan in plans if dealt]
    assert len(merges) == 3 and not any("Exchange" in plan for plan in merges)
    assert all(plan.count("Exchange hashpartitioning") <= 1 for _, plan in plans)


@pytest.mark.parametrize("dropped", [[], [0], [4], [0, 1, 2, 3, 4], [1, 3]])
def test_kept_lines(spark, dropped):
    row = spark.createDataFrame([(["a", "b", "c", "d", "e"], dropped)], "lines array<string>, gone array<int>")
    assert row.select(kept_lines(F.col("lines"), F.col("gone"))).first()[0] == [c for i, c in enumerate("abcde") if i not in dropped]


def test_line_keys_lower_only_ascii_letters(spark):
    lines = [" \x0b\tÀB c\r", " X", "PLAIN", ""]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(line_key(F.col("line"))).collect()
    assert [r[0] for r in got] == list(map(key, lines))
