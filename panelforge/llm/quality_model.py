"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few rates. The model holds one lookup table per
feature and one per chosen pair of features, and a text's score is the logistic
function of the sum of its entries. The tables are learnt by cyclic boosting:
feature after feature, a shallow tree over the feature's bins is fitted to what
the model still gets wrong, and a small part of it is added to the feature's
table. When the single features are learnt, the pairs that explain most of the
rest are boosted the same way with one split per feature.

The model is fitted on at most ``MAX_FIT_ROWS`` labelled documents, chosen by a
hash of their ids. Features and scores are computed by Spark over all texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, ship
from panelforge.session import table_path

FEATURES = ("log_words", "mean_word_bytes", "distinct_words", "symbols", "capitals", "digits", "marks", "distinct_lines", "packed_size")
MAX_FIT_ROWS = 20_000
BINS = 32
ROUNDS = 200
PAIR_ROUNDS = 50
PAIRS = 5
RATE = 0.1
LEAVES = 4
SHRINK = 5.0
ACCEPT = 0.3

_SYMBOLS, _CAPITALS, _DIGITS, _MARKS = b"#*$%&|<>{}[]=_~^\\/", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?.,;:"


def features(text: str | None) -> list[float]:
    """The features of one text; a null text counts as an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words, size = data.split(), max(len(data), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    return [math.log1p(len(words)), sum(map(len, words)) / max(len(words), 1), len(set(words)) / max(len(words), 1),
            share(_SYMBOLS), share(_CAPITALS), share(_DIGITS), share(_MARKS), len(set(lines)) / max(len(lines), 1),
            len(zlib.compress(data, 1)) / size]


class AdditiveModel:
    """Lookup tables over binned features and over pairs of them."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) if len(x) else np.array([]) for column in x.T]
        self.tables = np.zeros((x.shape[1], BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, BINS, BINS))
        rate = (y.sum() + 1) / (len(y) + 2)
        self.base = math.log(rate / (1 - rate))
        if len(np.unique(y)) == 2:
            self._fit(self.bins(x), y.astype(float))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)], axis=1)

    def _fit(self, b: np.ndarray, y: np.ndarray) -> None:
        total = np.full(len(y), self.base)

        def residual() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        for _ in range(ROUNDS):
            for j in range(b.shape[1]):
                g, h = residual()
                step = RATE * shallow_tree(np.bincount(b[:, j], g, BINS), np.bincount(b[:, j], h, BINS))
                self.tables[j] += step
                total += step[b[:, j]]
        g, h = residual()
        gain = {pair: quadrants(*_sums(b, pair, g, h))[1] for pair in combinations(range(b.shape[1]), 2)}
        self.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
        self.pair_tables = np.zeros((len(self.pairs), BINS, BINS))
        for _ in range(PAIR_ROUNDS):
            for k, pair in enumerate(self.pairs):
                step = RATE * quadrants(*_sums(b, pair, *residual()))[0]
                self.pair_tables[k] += step
                total += step[b[:, pair[0]], b[:, pair[1]]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality per row."""
        b = self.bins(x)
        total = self.base + sum(self.tables[j, b[:, j]] for j in range(b.shape[1]))
        total = total + sum(t[b[:, i], b[:, j]] for t, (i, j) in zip(self.pair_tables, self.pairs))
        return 1 / (1 + np.exp(-total))


def shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The value per bin of a tree with ``LEAVES`` leaves, each split where it explains most."""
    cum_g, cum_h = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    worth = lambda a, b: (cum_g[b] - cum_g[a]) ** 2 / (cum_h[b] - cum_h[a] + SHRINK)
    leaves = [(0, len(g))]
    for _ in range(LEAVES - 1):
        best = None
        for a, b in leaves:
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = worth(a, at) + worth(at, b) - worth(a, b)
                i = int(gains.argmax())
                if gains[i] > 1e-9 and (best is None or gains[i] > best[0]):
                    best = (gains[i], a, int(at[i]), b)
        if best is None:
            break
        _, a, middle, b = best
        leaves.remove((a, b))
        leaves += [(a, middle), (middle, b)]
    out = np.zeros(len(g))
    for a, b in leaves:
        out[a:b] = (cum_g[b] - cum_g[a]) / (cum_h[b] - cum_h[a] + SHRINK)
    return out


def _sums(b: np.ndarray, pair: tuple[int, int], g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cell = b[:, pair[0]] * BINS + b[:, pair[1]]
    return np.bincount(cell, g, BINS * BINS).reshape(BINS, BINS), np.bincount(cell, h, BINS * BINS).reshape(BINS, BINS)


def quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one split on each of two features, as a table, and what it explains."""
    corner = lambda v: np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    cg, ch = corner(g), corner(h)
    part = lambda c: (c[1:-1, 1:-1], c[1:-1, -1:] - c[1:-1, 1:-1], c[-1:, 1:-1] - c[1:-1, 1:-1],
                      c[-1, -1] - c[1:-1, -1:] - c[-1:, 1:-1] + c[1:-1, 1:-1])
    values = [(a, a / (b + SHRINK)) for a, b in zip(part(cg), part(ch))]
    gains = sum(a * v for a, v in values)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    out = np.zeros_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = (v[i, j] for _, v in values)
    return out, float(gains[i, j])


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([features(t.as_py()) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> AdditiveModel:
    """Fits the model on documents (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labels are used, so the table sent to every task and
    the features that come back are bounded. Labels that are null or have no
    document are left out. Without labels of both kinds the score is constant.
    """
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_id"), "quality")
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(F.col("quality").cast("int"), "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features_of(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in x.T]], names=["quality", *FEATURES])

    rows = sample.mapInArrow(described, "quality int, " + ", ".join(f"{f} double" for f in FEATURES)).toArrow()
    data = np.column_stack([c.to_numpy() for c in rows.columns]).astype(float).reshape(-1, len(FEATURES) + 1)
    data = data[np.lexsort(data.T)]
    return AdditiveModel(data[:, 1:], data[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel) -> tuple[DataFrame, str]:
    """Adds the probability of good quality to every row of ``docs``; returns the column's name too."""
    name = free_name(docs, "score")
    schema = docs.withColumn(name, F.lit(None).cast("double")).schema
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_features_of(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, schema), name


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    One document in five, by a checksum of its id, is held out: its label is never learnt from.
    """
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).filter(~held_out(F.col("doc_id")))
    scored, name = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(name).alias("score"),
                         (F.col(name) >= ACCEPT).cast("int").alias("predicted"))


ship(__name__)
