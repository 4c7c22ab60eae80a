"""Encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of
the piece they would form. It merges the best pair, leftmost first among equal
scores, offers the new neighbours, and stops when no pair forms a piece.
Symbols outside the vocabulary become their UTF-8 bytes' pieces.

Texts are first cut before spaces, provided that no piece of the vocabulary
reaches across a cut. The same cuts recur all over a corpus, so each is merged
once per task. The new cuts of a batch are merged together: their agendas are
the rows of a matrix of pair ranks, and every step merges each row's best pair.
Long cuts and cuts with characters outside the vocabulary use a heap instead.
Texts are decoded with the sentencepiece library, which also checks the agenda:
it encodes every cut once when a task learns it, and some whole texts of every
Arrow batch. Where a cut's ids differ or can't be compared alone, it encodes all
texts of that step.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, ship

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
CACHED_CUTS = 200_000
CHECK_EVERY = 100
CHARS_PER_STEP = 500_000
WIDTHS = (6, 8, 10, 12, 16, 24)  # cuts of up to so many symbols are merged side by side
ROWS_TOGETHER = 4096  # keeps the matrices within a processor's cache
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes texts, remembering the piece ids of the cuts it has seen.

    ``slot`` numbers the cuts; the ids of all cuts lie one after another in one
    array, where ``starts`` and ``counts`` find a cut's own.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        self.ids = {self.pieces[i]: i for i in ids if i not in special}
        scores = sorted({-self.library.get_score(i) for i in self.ids.values()})
        order = {score: n for n, score in enumerate(scores)}
        self.rank = {piece: order[-self.library.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.forget()
        self._build_pairs()
        longer = [p for p in self.ids if len(p) > 1]
        alone = ""
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            self.cut = re.compile(".+", re.DOTALL).findall
        else:
            alone = "".join(c for c in "\n\t" if not any(c in p for p in longer))
            self.cut = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]+" * bool(alone)).findall
        self.after_break = len(self.library.encode("\n")) if "\n" in alone else None  # where a cut's ids start behind a line break
        self.confirmed = False

    def forget(self) -> None:
        """Starts over with the empty cut alone, which stands for the end of a text."""
        self.slot = {"": 0}
        self.values = np.array([self.library.eos_id()], dtype=np.int32)
        self.counts = np.array([1])
        self.starts = np.array([0])

    def _build_pairs(self) -> None:
        """Sorted keys of all pairs of pieces that form a piece, with that piece's rank and id."""
        size = self.size = len(self.pieces)
        found = sorted((self.ids[p[:k]] * (size + 1) + self.ids[p[k:]], self.rank[p], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        keys, ranks, ids = np.array(found or [(-1, NO_PAIR, 0)], dtype=np.int64).T
        self.pair_keys, self.pair_ranks, self.pair_ids = keys.copy(), ranks.astype(np.int32), ids.astype(np.int32)
        self.symbol = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of symbols forms; ``NO_PAIR`` where there is none."""
        key = left.astype(np.int64) * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def learn(self, cuts: set[str]) -> None:
        """Merges new cuts, side by side where they are short, and remembers their ids."""
        ordered = sorted(cuts, key=len)
        lengths = np.fromiter(map(len, ordered), dtype=np.int64, count=len(ordered))
        bounds = np.searchsorted(lengths, [0, *WIDTHS], side="right")
        values, counts = [self.values], [self.counts]
        for width, a, b in zip(WIDTHS, bounds, bounds[1:]):
            for i in range(a, b, ROWS_TOGETHER):
                block = slice(i, min(i + ROWS_TOGETHER, b))
                for rows, symbols, length in self._merge_rows(ordered[block], lengths[block], width):
                    self.slot.update(zip((ordered[i + r] for r in rows.tolist()), range(len(self.slot), len(self.slot) + len(rows))))
                    values.append(symbols[np.arange(width) < length[:, None]])
                    counts.append(length)
        for cut in cuts.difference(self.slot):
            ids = np.array(self.merge(cut), dtype=np.int32)
            self.slot[cut] = len(self.slot)
            values.append(ids)
            counts.append(np.array([len(ids)]))
        self.values, self.counts = np.concatenate(values), np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts

    def _agrees(self, known: int) -> bool:
        """Whether the library gives all cuts but the first ``known`` the same ids; False where it can't tell.

        It would put a space before a cut, so each is encoded behind a line break.
        """
        if self.after_break is None:
            return False
        behind_breaks = [f"\n{cut}" for cut in islice(self.slot, known, None)]
        found = [ids[self.after_break:] for ids in self.library.encode(behind_breaks, num_threads=1)]
        own = self.values[self.counts[:known].sum():]
        return list(map(len, found)) == self.counts[known:].tolist() and list(chain.from_iterable(found)) == own.tolist()

    def _merge_rows(self, cuts: list[str], length: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yields finished rows as (row numbers, symbols, number of symbols)."""
        codes = np.array(cuts, dtype=f"<U{width}").view("<u4").reshape(-1, width)
        beyond = np.arange(width) >= length[:, None]
        symbols = np.where(beyond, np.int32(self.size), self.symbol[codes])
        row = np.flatnonzero((symbols >= 0).all(axis=1))  # the others are left to the heap
        symbols, length = symbols[row], length[row]
        ranks, ids = self._pairs(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(len(row)), best] < NO_PAIR
            if not going.all():
                yield row[~going], symbols[~going], length[~going]
            row, symbols, ranks, ids, best = row[going], symbols[going], ranks[going], ids[going], best[going]
            if not len(row):
                break
            length = length[going] - 1
            each, merged = np.arange(len(row)), ids[np.arange(len(row)), best]
            to = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, to + (to > best[:, None]), axis=1)
            symbols[each, best] = merged
            symbols = np.column_stack([symbols, np.full(len(row), self.size, dtype=symbols.dtype)])
            shifted = np.minimum(to + (to > best[:, None]), len(to) - 1)
            ranks, ids = np.take_along_axis(ranks, shifted, axis=1), np.take_along_axis(ids, shifted, axis=1)
            ranks[:, -1] = NO_PAIR
            ranks[each, best], ids[each, best] = self._pairs(merged, symbols[each, best + 1])
            inner = np.flatnonzero(best)
            left = best[inner] - 1
            ranks[inner, left], ids[inner, left] = self._pairs(symbols[inner, left], merged[inner])

    def merge(self, text: str) -> list[int]:
        """Piece ids of a text by the agenda of adjacent pairs."""
        rank, n = self.rank, len(text)
        whole = self.ids.get(text) if n == 1 else None
        if whole is not None:
            return [whole]
        symbols = list(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in rank:
                    heapq.heappush(agenda, (rank[right], i, right))
            h = before[i]
            if h >= 0 and (left := symbols[h] + pair) in rank:
                heapq.heappush(agenda, (rank[left], h, left))
        out: list[int] = []
        for symbol in filter(None, symbols):
            found = self.ids.get(symbol)
            out.extend([found] if found is not None else [self.bytes[b] for b in symbol.encode()])
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text's end id last, and where each text starts and ends in it.

        ``confirmed`` then tells whether the library agrees on every new cut.
        """
        cuts = [[*self.cut(self.library.normalize(t)), ""] for t in texts]
        if len(self.slot) > CACHED_CUTS:
            self.forget()
        known = len(self.slot)
        self.learn(set(chain.from_iterable(cuts)).difference(self.slot))
        self.confirmed = self._agrees(known)
        ends = np.cumsum(np.fromiter(map(len, cuts), dtype=np.int64, count=len(cuts)))
        slots = np.fromiter(map(self.slot.__getitem__, chain.from_iterable(cuts)), dtype=np.int64, count=int(ends[-1]))
        counts = self.counts[slots]
        upto = np.cumsum(counts)
        ids = self.values[np.repeat(self.starts[slots] - upto + counts, counts) + np.arange(upto[-1])]
        return ids, np.concatenate([[0], upto[ends - 1]])


def steps(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``CHARS_PER_STEP`` characters, to bound a task's memory."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS_PER_STEP:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, model_path: str) -> tuple[DataFrame, str]:
    """Adds a struct of ``ids`` (array<int>) and ``decoded`` (string) to every row; returns its name too.

    A null text is encoded as an empty one, whose only id is the end id. The
    model file is read where the session runs and sent along with the tasks.
    Raises ``ValueError`` when a checked text's ids differ from the library's.
    """
    name = free_name(docs, "encoded")
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    at = docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            every = [t or "" for t in batch.column(at).to_pylist()]
            for start, end in steps(every):
                part, texts = batch.slice(start, end - start), every[start:end]
                ids, bounds = encoder.encode(texts)
                lists = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
                every_nth = CHECK_EVERY if encoder.confirmed else 1
                for i in range(-start % every_nth, len(texts), every_nth):
                    if lists[i] != encoder.library.encode(texts[i], add_eos=True):
                        raise ValueError("the agenda and the sentencepiece library disagree on a text")
                result = pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array([encoder.library.decode(x) for x in lists], pa.string())], names=["ids", "decoded"])
                yield pa.RecordBatch.from_arrays([*part.columns, result], names=[*part.schema.names, name])

    schema = docs.select("*", F.lit(None).cast("struct<ids:array<int>,decoded:string>").alias(name)).schema
    return docs.mapInArrow(encoded, schema), name


def default_model() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, number of ids, and SHA-256 digests of the ids and of the decoded text."""
    rows, name = encode_documents(docs.select("doc_id", "text"), model_path)
    ids = F.col(name)["ids"]
    return rows.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col(name)["decoded"].cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document with the default vocabulary and decodes it again."""
    return encoding_digests(documents(spark, tables_dir), default_model())


ship(__name__)
