"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of the k smallest distinct hashes of a text's
five-word shingles. Two sketches estimate how alike their texts are, how much
of one lies in the other, and how many distinct shingles a text has. Sketches
of parts merge into the sketch of the whole, so a book, a site or a corpus
needs no second pass over its texts.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelforge.llm.common import let, words_of

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash per shingle; a text of fewer words is one shingle, one without words has none."""
    def shingles(h: Column) -> Column:
        whole = F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(h)))
        runs = F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, width)]))
        return F.when(F.size(h) < width, whole).otherwise(runs)

    return let(F.transform(words_of(text), lambda w: F.xxhash64(w)), shingles)


def sketch(text: Column, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text; null and wordless texts have an empty one."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, width))), 1, size)


def merged(*sketches: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of several parts together, from the parts' sketches in one row."""
    return F.slice(F.sort_array(reduce(F.array_union, sketches)), 1, size)


def merge_sketches(parts: DataFrame, keys: list[str], sketch_column: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per key from the sketches of any number of rows.

    Spark keeps only each task's ``size`` smallest hashes per key before the
    shuffle, so a key with a third of all rows stays small.
    """
    hashes = parts.select(*keys, F.explode(sketch_column).alias("_hash"))
    rank = F.dense_rank().over(W.partitionBy(*keys).orderBy("_hash"))
    smallest = hashes.withColumn("_rank", rank).filter(F.col("_rank") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias(sketch_column))


def distinct_shingles(s: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(s, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(s) < size, F.size(s).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; two empty sketches are alike (1)."""
    def shared(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))

    return let(merged(a, b, size=size), shared)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    together = distinct_shingles(merged(a, b, size=size), size)
    share = resemblance(a, b, size) * together / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(s: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(s, lambda x: F.lpad(F.hex(x), 16, "0")), "")
