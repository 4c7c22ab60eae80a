"""Finds stretches of text that repeat themselves with a period, and collapses them.

Broken pages and generated spam repeat a phrase of any length again and again. A
run is a stretch of words that equal the words ``period`` places later, for its
smallest period; it has at least ``MIN_WORDS`` words and three periods, and cannot be
extended. Every word of a run therefore occurs three times within it.

Texts are first split at rare words: a word that occurs fewer than three times
in its segment belongs to no run there. What is left falls into smaller
segments, where more words are rare, until nothing changes. Ordinary prose is
gone after a few rounds.

The surviving segments are scanned by lag. For windows of 1, 2, 4, ... words, each
position gets the lag to the next equal window. In a run whose period is no
longer than the window and longer than half of it, that lag is the period all
along, so each stretch of one lag is a run. The work grows as n log n with
the length of a segment, so very long texts are no danger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import free_name, ship

MIN_WORDS = 24
MIN_PERIODS = 3
BYTES_PER_STEP = 4_000_000


def surviving_words(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that rare words do not rule out, and the number of the segment each lies in.

    ``words`` are numbers that stand for words, and ``text`` numbers the text each
    belongs to.
    """
    at, segment = np.arange(len(words)), text.astype(np.int64)
    while len(at):
        _, place, times = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        kept = times[place] >= MIN_PERIODS
        left, home = at[kept], segment[kept]
        cut = np.ones(len(left), dtype=bool)
        cut[1:] = (np.diff(left) > 1) | (np.diff(home) > 0)
        number = np.cumsum(cut) - 1
        long = np.bincount(number, minlength=1)[number] >= MIN_WORDS if len(left) else cut
        if kept.all() and long.all():
            break
        at, segment = left[long], number[long]
    return at, segment


def scan_lags(words: np.ndarray) -> np.ndarray:
    """All runs in one array of word numbers, as rows ``start, length, period``."""
    runs, window = [np.zeros((0, 3), dtype=np.int64)], 1
    at, name = np.arange(len(words)), words.astype(np.int64)  # where windows start that have an equal, and what names them
    while len(at):
        order = np.argsort(name, kind="stable")
        equal = np.diff(name[order]) == 0
        here, there = at[order[:-1][equal]], at[order[1:][equal]]
        sound = (there - here <= window) & (2 * (there - here) > window)
        place = np.argsort(here[sound])
        first, lag = here[sound][place], (there - here)[sound][place]
        if len(first):
            new = np.flatnonzero(np.r_[True, (np.diff(first) > 1) | (np.diff(lag) != 0)])
            last = first[np.r_[new[1:], len(first)] - 1]
            length, period = last - first[new] + window + lag[new], lag[new]
            full = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            runs.append(np.stack([first[new], length, period], axis=1)[full])
        # A window of twice the size has an equal only if both halves do.
        number = np.full(len(words) + window, -1)
        twin = np.r_[False, equal] | np.r_[equal, False]
        number[at[order[twin]]] = np.cumsum(np.r_[True, ~equal])[twin]
        at = np.flatnonzero((number[:-window] >= 0) & (number[window:] >= 0))
        name = number[at] * (len(words) + 1) + number[at + window]
        window *= 2
    return np.concatenate(runs)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The runs of many texts at once, as rows ``start, length, period`` with starts counted over all texts, sorted."""
    at, segment = surviving_words(words, text)
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # Numbered by segment and word, no stretch across two segments equals any other.
    _, own = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True)
    runs = scan_lags(own)
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _steps(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts of about ``BYTES_PER_STEP`` bytes, to bound a task's memory."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = upto[start - 1] if start else 0
        end = max(int(np.searchsorted(upto, done + BYTES_PER_STEP, side="right")), start + 1)
        yield texts.slice(start, end - start)
        start = end


def runs_and_rest(texts: pa.Array) -> pa.StructArray:
    """Per text its ``runs`` and the ``collapsed`` text, where each run keeps only its first period."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    some = pc.not_equal(flat, "")
    flat, text = flat.filter(some), text[some.to_numpy(zero_copy_only=False)]
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    words = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(words, text)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    left = pa.LargeListArray.from_arrays(pa.array(np.searchsorted(np.flatnonzero(kept), starts)), flat.filter(pa.array(kept)))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    fields = [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                      pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=["runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a struct of ``runs`` and the ``collapsed`` text to every row of ``docs``; returns the column's name too.

    ``runs`` has ``start``, ``length`` and ``period`` in words, sorted by start and
    period; words are split at ASCII white space. The collapsed text has single
    spaces, and leaves out what any run repeats after its first period. A null or
    empty text has no runs and an empty collapsed text. Rows are independent of
    each other, so repeated rows and ids make no difference.
    """
    name = free_name(docs, "periodic")
    schema = docs.withColumn(name, F.lit(None).cast("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")).schema
    at = docs.columns.index("text")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _steps(batch.column(at)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns, runs_and_rest(texts)], names=[*batch.schema.names, name])

    return docs.mapInArrow(collapsed, schema), name


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; the earliest, then the shortest period, among equals. Null when there is none."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*[F.nullif(F.signum(x).cast("int"), F.lit(0)) for x in (more, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0))

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    rows, name = collapse_periodic_runs(docs.select("doc_id", "text"))
    runs, best = F.col(name)["runs"], F.col("best")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.withColumn("best", strongest_run(runs)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col(name)["collapsed"].cast("binary"), 256).alias("collapsed_sha256"))


ship(__name__)
