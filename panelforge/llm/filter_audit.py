"""Audit of how filters interact: what each removes in every order, and its fair share.

Filters overlap, so what one removes depends on those before it. Every document
is reduced to the set of filters it fails. The counts of these sets give what
each coalition of filters removes, and all else follows from that small table:

- a step of an order removes the difference of two coalitions;
- the fair shares (Shapley values) are the weights of an additive model of the
  coalitions' removals, fitted by least squares with the kernel weights
  ``(n - 1) / (C(n, s) * s * (n - s))`` under the constraint that the shares add up
  to what all filters remove together. The normal equations do not depend on the
  counts, so they are solved once, in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, let, stored, words_of
from panelforge.session import table_path


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solves a regular linear system for several right-hand sides by exact elimination."""
    rows = [list(a) + list(b) for a, b in zip(matrix, right)]
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def share_weights(n: int) -> list[list[int]]:
    """Per filter, the whole numbers that turn the removals of all ``2 ** n`` coalitions into its share times ``n!``.

    They come from the constrained least-squares problem: its normal equations,
    bordered by the constraint, with one right-hand side per coalition.
    """
    coalitions = range(2 ** n)
    member = [[Fraction(c >> i & 1) for i in range(n)] for c in coalitions]
    weight = [Fraction(n - 1, comb(n, s) * s * (n - s)) if 0 < (s := c.bit_count()) < n else Fraction(0) for c in coalitions]
    normal = [[sum(w * m[i] * m[j] for w, m in zip(weight, member)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    right = [[weight[c] * member[c][i] for c in coalitions] for i in range(n)]
    border = [Fraction(c == 2 ** n - 1) for c in coalitions]
    solved = solve([*normal, [Fraction(1)] * n + [Fraction(0)]], [*right, border])[:n]
    return [[int(x * factorial(n)) for x in row] for row in solved]


def audit_filters(rows: DataFrame, part: str, failed: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """What each filter removes at each step of every order, per value of the column ``part``.

    ``failed`` maps one-letter filter names to conditions that are true where a
    row fails; ``losses`` names further conditions, whose rows are counted where
    they are removed. A null condition counts as false, and null parts form one
    part. All ``n!`` orders are listed, so this is for up to about seven filters.
    Every part has every order and step, with zeros; an empty table has no part.
    """
    names, n = "".join(failed), len(failed)
    sets, filters, measures = range(2 ** n), range(n), ["rows", *losses]
    bits = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failed.values())), F.lit(0))
    counted = (rows.select(F.col(part).alias("part"), bits.alias("set"), *[F.coalesce(c, F.lit(False)).alias(k) for k, c in losses.items()])
               .groupBy("part", "set").agg(F.count("*").alias("rows"), *[F.count_if(k).alias(k) for k in losses]))
    # One row a part. Each measure is an array: first by set of failed filters, then by coalition, of what the coalition removes.
    by_set = counted.groupBy("part").agg(*[
        F.array(*[F.coalesce(F.sum(F.when(F.col("set") == s, F.col(m))), F.lit(0)) for s in sets]).alias(m) for m in measures])
    removals = by_set.select(
        "part", F.aggregate("rows", F.lit(0).cast("long"), lambda total, x: total + x).alias("all"),
        F.array(*[F.col("rows")[1 << i] for i in filters]).alias("only"),
        *[F.array(*[sum((F.col(m)[s] for s in sets if s & c), F.lit(0).cast("long")) for c in sets]).alias(m) for m in measures])
    shares = F.array(*[sum(F.col("rows")[c] * w for c, w in enumerate(weights) if w) for weights in share_weights(n)])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = (removals.withColumn("shares", shares).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))

    def coalition(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))

    first_letters = lambda count: F.substring("filter_order", F.lit(1), count)
    steps = steps.withColumns({
        "at": F.instr(F.lit(names), F.substring("filter_order", F.col("step"), F.lit(1))) - 1,
        "before": coalition(first_letters(F.col("step") - 1)), "after": coalition(first_letters(F.col("step")))})
    removed = {m: F.get(m, F.col("after")) - F.get(m, F.col("before")) for m in measures}
    fails = F.get(F.array(*[F.col("rows")[1 << i] for i in filters]), F.col("at"))
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - F.get("rows", F.col("after"))).alias("kept"), removed["rows"].alias("removed"),
        (fails - removed["rows"]).alias("redundant"), F.get("only", F.col("at")).alias("unique_fails"),
        *[removed[k].alias(k) for k in losses], F.get("shares", F.col("at")).alias("shapley"))


def with_copies(hashed: DataFrame) -> tuple[DataFrame, str]:
    """Adds whether a smaller ``doc_id`` has the same text hashes ``h1`` and ``h2``; returns the column's name too.

    Rows without an id are no copies, and rows that repeat an id are no copies
    of each other.
    """
    name = free_name(hashed, "copy")
    first = hashed.filter("doc_id is not null").groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id")).withColumn(name, F.lit(False))
    # Joining on the id too spreads a large group of copies over all tasks.
    return hashed.join(first, ["h1", "h2", "doc_id"], "left").withColumn(name, F.coalesce(name, F.col("doc_id").isNotNull())), name


def text_failures(text: Column) -> Column:
    """Which of the rules that look at one text alone it fails: short, repetitive, shouting, symbols. A null text is empty."""
    text = F.coalesce(text, F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return let(words_of(text), lambda w: F.struct(
        (F.size(w) < 200).alias("short"), (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).alias("repetitive"),
        (100 * capitals.cast("long") > 2 * F.char_length(text)).alias("shouting"), text.rlike("[#$%&*|]").alias("symbols")))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per source: A short, B repetitive, C shouting, D symbols, E copies.

    Also counts how many good and how many toxic documents each step removes,
    by the labels there are.
    """
    text = F.coalesce("text", F.lit(""))
    measured = stored(documents(spark, tables_dir).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), text_failures(F.col("text")).alias("fails"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows, copy = with_copies(measured)
    failed = dict(zip("ABCD", (F.col("fails")[c] for c in ("short", "repetitive", "shouting", "symbols")))) | {"E": F.col(copy)}
    return audit_filters(rows.join(labels, "doc_id", "left"), "source", failed, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
