"""Periodic runs against a brute-force search, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from panelforge.llm import periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that equals itself some words later, reduced to those whose period is the smallest."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q) and not any(s <= i and i + n <= s + m for (s, m), p in found.items() for n in [j + q - i] if q % p == 0):
                found[i, j + q - i] = q
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts() -> list[str | None]:
    """Invented texts: random words from alphabets of many sizes, with stretches that repeat, some overlapping."""
    rng = random.Random(9)
    texts: list[str | None] = [None, "", " \n\t ", "one", "same " * 23, "same " * 24, "a b " * 12, "é è " * 30, "x" * 5000]
    for n in range(160):
        words = [f"w{rng.randrange(1 + n % 9 ** (1 + n % 4))}" for _ in range(rng.randrange(10, 160))]
        for _ in range(rng.randrange(4)):
            p = rng.randrange(1, 30)
            unit = [f"w{rng.randrange(40)}" for _ in range(p)]
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(10)] = (unit * 40)[:rng.randrange(1, 4 * p + 30)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + texts[40:44])], "doc_id long, text string, periodic string")
    rows, name = periodic_runs.collapse_periodic_runs(docs)
    got = {r["doc_id"]: r for r in rows.collect()}
    assert len(got) == len(texts) + 4 and name != "periodic" and {r["periodic"] for r in got.values()} == {"kept"}
    some = 0
    for i, text in enumerate(texts + texts[40:44]):
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_force(words)
        assert [tuple(r) for r in got[i][name]["runs"]] == want
        assert got[i][name]["collapsed"] == collapsed(words, want)
        some += bool(want)
    assert some > 40
    assert periodic_runs.collapse_periodic_runs(docs.limit(0))[0].count() == 0


def test_digests_and_strongest_run(spark):
    texts = [*_texts(), "a b c " * 20 + "x y " + "d e f " * 20, "a " * 30 + "b c " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.run_digests(docs).collect():
        words = [w.decode() for w in (texts[row["doc_id"]] or "").encode().split()]
        runs = brute_force(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


@pytest.mark.parametrize("period", [1, 7, 40_000])
def test_very_long_texts(period):
    words = np.arange(400_000) % period
    assert periodic_runs.find_runs(words, np.zeros(len(words), int)).tolist() == [[0, len(words), period]]


def test_steps_cover_all_texts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(periodic_runs, "BYTES_PER_STEP", 10)
    texts = pa.array(["123456", None, "", "12345", "1" * 50, "1", "2"])
    assert [t for part in periodic_runs._steps(texts) for t in part.to_pylist()] == texts.to_pylist()
