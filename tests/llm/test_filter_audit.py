"""The filter audit against a run of every order, document by document."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations, permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from panelforge.llm import filter_audit


@pytest.mark.parametrize("n", [2, 3, 4, 5])
def test_share_weights_are_the_mean_over_all_orders(n):
    rng = random.Random(n)
    removed = [0, *[rng.randrange(1000) for _ in range(2 ** n - 1)]]
    for i, weights in enumerate(filter_audit.share_weights(n)):
        total = Fraction(0)
        for order in permutations(range(n)):
            before = sum(1 << j for j in order[:order.index(i)])
            total += removed[before | 1 << i] - removed[before]
        assert sum(w * r for w, r in zip(weights, removed)) == total


def brute_force(rows: list[dict], names: str) -> dict[tuple, tuple]:
    """Applies the filters to the rows one after another, in every order."""
    out = {}
    for part in {r["part"] for r in rows}:
        mine = [r for r in rows if r["part"] == part]
        shares = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r["fails"]]
                left = [r for r in left if f not in r["fails"]]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r["fails"] for r in mine) - len(gone), sum(r["fails"] == {f} for r in mine), sum(r["good"] is True for r in gone), f]
        for k, v in out.items():
            if k[0] == part:
                v[-1] = shares[v[-1]]
    return {k: tuple(v) for k, v in out.items()}


def test_audit_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [{"part": rng.choice(["x", "y", None]), "fails": {f for f in "PQR" if rng.random() < 0.4}, "good": rng.choice([True, False, None])} for _ in range(200)]
    rows.append({"part": "whole", "fails": set(), "good": None})
    table = spark.createDataFrame([(r["part"], *[f in r["fails"] or None for f in "PQR"], r["good"], 1) for r in rows],
                                  "rows string, P boolean, Q boolean, R boolean, good boolean, step int")
    audit = filter_audit.audit_filters(table, "rows", {f: F.col(f) for f in "PQR"}, {"good_lost": F.col("good")})
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["shapley"]) for r in audit.collect()}
    assert got == brute_force(rows, "PQR") and len(got) == 4 * factorial(3) * 3
    assert filter_audit.audit_filters(table.limit(0), "rows", {f: F.col(f) for f in "PQR"}, {}).count() == 0


def _texts() -> list[str | None]:
    """Invented texts that fail each set of rules, with copies, nulls and blanks."""
    rng = random.Random(8)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    texts: list[str | None] = [None, "", " \n", "A", "$", None]
    for bits in combinations([0, 1, 2, 3] * 2, 3):
        text = plain(50 if 0 in bits else 250)
        text = " ".join(text.split()[:20] * 20) if 1 in bits else text
        text = text.upper() if 2 in bits else text
        texts += [text + " 5%" if 3 in bits else text] * rng.randrange(1, 4)
    return texts


def test_document_audit_matches_brute_force(spark, tmp_path):
    texts, rng = _texts(), random.Random(1)
    docs = [(i, t, rng.choice(["web", "books", "", None])) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = {i: q == 1 for i, q, _ in labels}
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text for t in texts[:i])}
        rows.append({"part": source or "", "fails": {f for f, failed in fails.items() if failed}, "good": good.get(i)})
    audit = filter_audit.document_filter_audit(spark, str(tmp_path))
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["shapley"]) for r in audit.collect()}
    assert got == brute_force(rows, "ABCDE") and len(got) == 3 * 600
    assert audit.filter("filter_order = 'ABCDE'").agg(F.sum("toxic_lost")).first()[0] == sum(t == 1 and bool(r["fails"]) for i, _, t in labels for d, r in zip(docs, rows) if d[0] == i)


def test_copies_under_odd_ids(spark):
    rows = [(1, 5, 5), (2, 5, 5), (2, 5, 5), (1, 5, 5), (None, 5, 5), (3, 5, 6), (None, 7, 7)]
    out, name = filter_audit.with_copies(spark.createDataFrame(rows, "doc_id long, h1 long, h2 long"))
    assert sorted((r["doc_id"] or 0, r[name]) for r in out.collect()) == [(0, False), (0, False), (1, False), (1, False), (2, True), (2, True), (3, False)]
