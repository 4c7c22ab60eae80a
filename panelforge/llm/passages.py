"""Removes lines, paragraphs and passages that repeat across a corpus, by hashing them.

A text is cut into units: lines, and within lines sentences, which begin after
closing punctuation or with a capital letter. Cuts depend only on the
characters around them, so a passage pasted into the middle of a line is cut
the same way everywhere. Units, whole lines and whole paragraphs (lines up to a
blank one) are compared by a digest of their normalised text (lower case,
single spaces). The earliest occurrence, by document id and position, stays.
Later copies of a whole line or paragraph go from ``min_line_words`` words on.
Sentences inside other lines go where repeated ones follow one another for at
least ``min_words`` words, so short phrases that any text may contain are left
alone. Scripts without spaces between words are measured in characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, ship, stored

MIN_WORDS = 25
MIN_LINE_WORDS = 4
# Thai, Lao, Burmese and Khmer put spaces between phrases; Chinese and Japanese end sentences without a space.
PHRASED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
UNIT = re.compile(r"[^\s](?:[^\n.!?。！？\s]+|[.!?]+(?=[^\s.!?。！？])|[^\S\n]+(?![A-ZÀ-ÖØ-ÞŒŠŽ\s%s]))*[.!?。！？]*" % PHRASED)
UNSPACED = re.compile(f"[{PHRASED}\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
UNSPACED_PER_WORD = 2
UNITS_PER_BATCH = 50_000


def _digest(text: str) -> tuple[int, int]:
    """A 128-bit digest as two signed halves."""
    digest = xxhash.xxh3_128_digest(text)
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _length(words: list[str], spaced: bool) -> int:
    """Number of words, where characters of scripts without spaces count as a share of a word each."""
    if spaced:
        return len(words)
    signs = [len(UNSPACED.findall(w)) for w in words]
    return sum(n == 0 for n in signs) + -(-sum(signs) // UNSPACED_PER_WORD)


def units(text: str) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """Every unit of a text, and every line and paragraph of several units.

    Each has the number of its first unit, how many units it spans if it is a
    whole line or paragraph (else 0), start, end, number of words and digest.
    """
    spaced = text.isascii() or not UNSPACED.search(text)
    found = []
    line_starts, paragraph_starts, end = [], [], 0
    for i, m in enumerate(UNIT.finditer(text)):
        breaks = text.count("\n", end, m.start())
        if breaks or not i:
            line_starts.append(i)
        if breaks > 1 or not i:
            paragraph_starts.append(i)
        end = m.end()
        words = m[0].lower().split()
        found.append((m.start(), end, _length(words, spaced), " ".join(words)))
    lines = list(zip(line_starts, [*line_starts[1:], len(found)]))
    single = {a for a, b in lines if b - a == 1}
    for i, (start, end, words, normal) in enumerate(found):
        yield (i, int(i in single), start, end, words, *_digest(normal))
    paragraphs = zip(paragraph_starts, [*paragraph_starts[1:], len(found)])
    for a, b in dict.fromkeys([*lines, *paragraphs]):
        if b - a > 1:
            whole = found[a:b]
            yield (a, b - a, whole[0][0], whole[-1][1], sum(u[2] for u in whole), *_digest(" ".join(u[3] for u in whole)))


def _unit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "unit", "whole", "start", "end", "words", "h1", "h2"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    rows: list[tuple] = []

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows.extend((doc_id, *unit) for unit in units(text.as_py() or ""))
            if len(rows) >= UNITS_PER_BATCH:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``doc_id, start, end``: the passages to remove, as offsets in code points of the original text.

    Rows without an id or text have none. A repeated row counts once. Where
    different texts share an id, offsets could not tell them apart, so those
    texts have none either and are compared with no others.
    """
    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = named.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("least"), F.max(F.xxhash64("text")).alias("most"))
    unclear = stored(texts.filter("least != most").select("doc_id"))
    cut = stored(named.join(unclear, "doc_id", "left_anti")
                 .mapInArrow(_unit_batches, "doc_id long, unit int, whole int, start int, end int, words int, h1 long, h2 long"))
    place = F.struct("doc_id", "unit")
    first = stored(cut.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                   .filter("times > 1").select("h1", "h2", "first"))
    later = (cut.join(first, ["h1", "h2"]).filter(place != F.col("first"))
             .select("doc_id", "unit", "whole", "start", "end", "words").repartition("doc_id").distinct())
    is_unit = F.col("whole") <= 1
    in_text = W.partitionBy("doc_id").orderBy("unit", "whole")
    # Units that follow one another share a run; a line or paragraph of several units has none.
    run = F.when(is_unit, F.col("unit") - F.sum(is_unit.cast("int")).over(in_text.rowsBetween(W.unboundedPreceding, 0)))
    run_words = F.sum("words").over(W.partitionBy("doc_id", "run"))
    gone = later.withColumn("run", run).withColumn("run_words", run_words).filter(
        (is_unit & (F.col("run_words") >= min_words)) | ((F.col("whole") >= 1) & (F.col("words") >= min_line_words)))
    # What overlaps or follows directly goes as one span, with the white space between.
    next_unit = F.col("unit") + F.greatest("whole", F.lit(1))
    apart = F.col("unit") > F.max(next_unit).over(in_text.rowsBetween(W.unboundedPreceding, -1))
    span = F.sum(F.coalesce("apart", F.lit(True)).cast("int")).over(in_text.rowsBetween(W.unboundedPreceding, 0))
    return (gone.withColumn("apart", apart).withColumn("span", span).groupBy("doc_id", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).select("doc_id", "start", "end"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the sorted spans of code points."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")


def remove_repeated_passages(
        docs: DataFrame, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> tuple[DataFrame, str]:
    """Every row of ``docs`` with repeated passages cut from its text, and a column of the cut spans.

    Returns the table and that column's name. The spans (``start``, ``end``)
    are offsets in the original text; it is empty for untouched texts.
    """
    name = free_name(docs, "removed")
    id_name = free_name(docs, "_id")
    spans = repeated_passages(docs, min_words, min_line_words).groupBy(F.col("doc_id").alias(id_name)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = docs.join(spans, F.col("doc_id") == F.col(id_name), "left").drop(id_name).withColumn(name, F.coalesce(name, none))
    text = F.when(F.size(name) == 0, F.col("text")).otherwise(without_spans(F.col("text"), F.col(name)))
    return joined.withColumn("text", text), name


def distinct_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, the text without repeated passages, and the ``removed`` spans of every document."""
    rows, name = remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return rows.select("doc_id", "text", F.col(name).alias("removed"))


ship(__name__)
