"""Removes lines that earlier documents already hold, with a log-structured index of line hashes.

Corpora arrive in deliveries, and a delivery must be compared with everything
before it without reading old texts again. The index keeps the 128-bit hashes of
all lines seen so far in sorted runs. A delivery's new hashes are merge-anti-joined
with every run, and what none of them holds becomes a run of its own. When a
level has ``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level,
so few runs are ever open and each hash is rewritten a logarithmic number of times.

Runs are bucketed by hash: neither the joins nor the merges shuffle them. Lines
are compared without the white space around them and with A-Z in lower case.
Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.common import documents, free_name, stored
from panelforge.sources.buckets import read_bucketed, write_bucketed
from panelforge.sources.stored import folder_for_run, newest_version, write_version

MIN_CHARS = 10
RUNS_PER_LEVEL = 2
DELIVERIES = 4
HASH = ["h1", "h2"]
RUN_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in (*HASH, "owner")])
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal."""
    bare = F.btrim(line, F.lit(SPACE))
    # Lower-casing is much faster than translating, and the same where all characters are ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """The index of line hashes in ``folder``: sorted runs in levels, and versions of the list of live runs.

    The list is written last, so a delivery that was interrupted leaves the
    index as it was. One job at a time may add to an index. Merged runs stay
    until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        listed = newest_version(spark, f"{folder}/live")
        self.live = [] if listed is None else [tuple(r) for r in listed.orderBy("number").collect()]

    def _open(self, run: tuple[int, int, int]) -> DataFrame:
        number, _, buckets = run
        return read_bucketed(self.spark, f"{self.folder}/run-{number}", RUN_SCHEMA, HASH, buckets)

    def _write(self, rows: DataFrame, number: int, level: int, buckets: int, dealt: bool = False) -> tuple[int, int, int]:
        write_bucketed(rows, f"{self.folder}/run-{number}", HASH, buckets, dealt)
        return number, level, buckets

    def add(self, found: DataFrame) -> DataFrame:
        """Adds hashes with their ``owner`` (one row per hash) and returns those that no run held before."""
        fresh = reduce(lambda rows, run: rows.join(self._open(run), HASH, "left_anti"), self.live, found)
        number = max((n for n, _, _ in self.live), default=0) + 1
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        live = [*self.live, self._write(fresh, number, 0, buckets)]
        added = self._open(live[-1])
        level = 0
        while len(full := [r for r in live if r[1] == level]) >= RUNS_PER_LEVEL:
            number, level = number + 1, level + 1
            merged = reduce(lambda a, b: a.join(b.withColumnRenamed("owner", "_other"), HASH, "full_outer")
                            .select(*HASH, F.coalesce("owner", "_other").alias("owner")), map(self._open, full))
            same = len({r[2] for r in full}) == 1
            live = [r for r in live if r not in full] + [self._write(merged, number, level, full[0][2], dealt=same)]
        write_version(self.spark.createDataFrame(live, "number int, level int, buckets int").coalesce(1), f"{self.folder}/live")
        self.live = live
        return added


def repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = MIN_CHARS) -> DataFrame:
    """Adds one delivery to the index and returns its lines to drop: ``doc_id, text_hash, dropped`` (sorted positions).

    A line stays where no earlier delivery holds it and no smaller ``doc_id`` of
    its own does. Rows that repeat an id count as one document, so what they
    share stays in each. Rows without an id neither lose nor claim a line. Lines
    of fewer than ``min_chars`` characters are left alone.
    """
    split = (docs.filter("doc_id is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", line_key(F.col("line"))).filter(F.char_length("line") >= min_chars))
    lines = stored(split.select("doc_id", "text_hash", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    fresh = runs.add(lines.groupBy(*HASH).agg(F.min("doc_id").alias("owner")))
    # Joining on the owner too spreads the copies of a frequent line over all tasks.
    return stored(lines.join(fresh.withColumnRenamed("owner", "doc_id"), [*HASH, "doc_id"], "left_anti")
                  .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped")))


def kept_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def without_lines(docs: DataFrame, repeated: DataFrame) -> tuple[DataFrame, str]:
    """Every row of ``docs`` without its repeated lines, and a column with their positions (null: none), whose name is returned."""
    name, doc_id, text_hash = (free_name(docs, c) for c in ("dropped", "_id", "_text_hash"))
    marked = repeated.select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("dropped").alias(name))
    joined = docs.join(marked, (F.col("doc_id") == F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), "left").drop(doc_id, text_hash)
    kept = F.array_join(kept_lines(F.split("text", "\n"), F.col(name)), "\n")
    return joined.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(kept)), name


def remove_repeated_lines(docs: DataFrame, folder: str, min_chars: int = MIN_CHARS) -> tuple[DataFrame, str]:
    """One delivery without the lines that earlier ones or smaller ids hold; ``folder`` keeps the index between deliveries.

    Returns what ``without_lines`` does. Null and empty texts stay as they are,
    and an empty delivery changes nothing.
    """
    return without_lines(docs, repeated_lines(docs, LineRuns(docs.sparkSession, folder), min_chars))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of what stays.

    The documents are taken in as deliveries of ascending ids, so each line
    stays in the document with the smallest id.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / DELIVERIES for i in range(1, DELIVERIES)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []))
    runs = LineRuns(spark, folder_for_run(spark))
    parts = [F.col("doc_id").between(a + 1, b) for a, b in zip(bounds, bounds[1:])]
    parts = [F.col("doc_id") <= bounds[0], *parts, F.col("doc_id") > bounds[-1]] if bounds else [F.lit(True)]
    repeated = reduce(DataFrame.union, [repeated_lines(docs.filter(part), runs) for part in parts])
    n_lines = free_name(docs, "n_lines")
    rows, name = without_lines(docs.withColumn(n_lines, F.size(F.split("text", "\n")).cast("long")), repeated)
    return rows.select("doc_id", n_lines, F.coalesce(F.size(name), F.lit(0)).cast("long").alias("n_dropped"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
