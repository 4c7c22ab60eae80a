"""Quality rules whose cutoffs follow each language and source.

Every text gets a few measures. Two fixed base rules reject very short texts
and texts that mostly repeat themselves. The other rules compare rates (mean
word length, symbols per word, share of repeated lines) with fences around the
quartiles of the document's own (language, source) group. A small group may
consist of junk, so its quartiles are blended with those of its language, which
weigh as much as ``PRIOR_DOCUMENTS`` documents; a group whose quartiles lie far from
its language's is judged by the language alone, and such a language by the whole
corpus. The quartiles come from sketches that count documents per logarithmic
bucket of a rate. Sketches merge by adding counts, so those of new deliveries can
be added to stored ones without reading old documents again, and they draw no
random numbers: the same documents always get the same cutoffs.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import WHITE_SPACE, documents, free_name, let, stored, words_of

SYMBOLS = "[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A packed value holds a position in its low bits and part of a hash above them.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class Rate:
    """A judged rate: how to compute it and the least spread its fences assume.

    The least spread keeps a group whose documents are nearly all alike from
    rejecting everything that differs a little. Where a rate depends on the
    language, no language is judged by the fences of the whole corpus.
    """

    name: str
    least_spread: float
    two_sided: bool = False
    by_language: bool = False


RATES = (Rate("mean_word_chars", 0.6, two_sided=True, by_language=True), Rate("symbols_per_word", 0.05), Rate("dup_line_share", 0.15))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_WIDTH = 3.0
PRIOR_DOCUMENTS = 30
BUCKET_RATIO = 1.02  # a bucket's upper edge over its lower one: quartiles are right to one percent
MAX_SHIFT = 1.0  # how many spreads a group's quartiles may lie outside those of its language


def _in_groups(packed: Column) -> Column:
    """Of packed values, those whose hash part occurs more than once, sorted."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftrightunsigned(a.bitwiseXOR(b), _POSITION_BITS) == 0, F.lit(False))

    return let(F.sort_array(packed), lambda s: F.filter(
        s, lambda p, i: same(p, F.get(s, i - 1)) | same(p, F.get(s, i + 1))))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more; overlaps count once.

    Windows are compared by a 64-bit hash, 36 bits at a time: one sort finds
    the positions that share the upper bits, a second sort among those finds
    the ones that share the lower bits. A text may have up to 2**28 words, more
    than fit into a string of Spark's largest size at common word lengths.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))

    def position(p: Column) -> Column:
        return p.bitwiseAND(F.lit(_POSITION_MASK).cast("long"))

    def repeated(t: Column) -> Column:
        upper = _in_groups(F.transform(
            t, lambda x, i: x.bitwiseAND(F.lit(~_POSITION_MASK).cast("long")).bitwiseOR(i.cast("long"))))
        both = _in_groups(F.transform(upper, lambda p: F.shiftleft(
            F.get(t, position(p).cast("int")), _POSITION_BITS).bitwiseOR(position(p))))
        return F.sort_array(F.transform(both, position))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def total(t: Column) -> Column:
        return F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0).cast("long")).otherwise(let(repeated(t), covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), total)


def measures(text: Column) -> Column:
    """Measures of one text as a struct of longs; a null text measures as an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    by_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"),
        m["w"]["word_chars"].alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        m["l"]["n_lines"].alias("n_lines"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words")))


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or over half of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _rate(name: str, m: Column) -> Column:
    value = {
        "mean_word_chars": m["word_chars"] / m["n_words"],
        "symbols_per_word": m["n_symbols"] / m["n_words"],
        "dup_line_share": m["n_dup_lines"] / m["n_lines"],
    }[name]
    return value.cast("double")


def rate_sketches(measured: DataFrame, measure_column: str) -> DataFrame:
    """Documents per (lang, source), rate and ``bucket``, over the documents that pass the base rules.

    Bucket ``b`` holds the rates up to ``BUCKET_RATIO ** b``; rates of zero have a null bucket.
    """
    m = F.col(measure_column)
    bucket = lambda rate: F.ceil(F.log(F.nullif(rate, F.lit(0.0))) / F.log(F.lit(BUCKET_RATIO))).cast("int")
    rates = F.array(*[F.struct(F.lit(r.name).alias("rate"), bucket(_rate(r.name, m)).alias("bucket")) for r in RATES])
    return (measured.filter(~base_failed(m)).select("lang", "source", F.explode(rates).alias("r"))
            .groupBy("lang", "source", "r.rate", "r.bucket").agg(F.count("*").alias("n")))


def merge_sketches(parts: DataFrame) -> DataFrame:
    """Merges the sketches of several deliveries (a union of ``rate_sketches`` tables)."""
    return parts.groupBy("lang", "source", "rate", "bucket").agg(F.sum("n").alias("n"))


def _quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """Per group, one column for each rate with the number of documents and the quartiles."""
    # The middle of a bucket stands for its documents.
    value = F.coalesce(F.pow(F.lit(BUCKET_RATIO), F.col("bucket") - 0.5), F.lit(0.0))
    rates = sketches.groupBy(*keys, "rate").agg(F.sum("n").alias("n"), F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q"))
    found = F.struct("n", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))
    return rates.groupBy(*keys).agg(*[F.max(F.when(F.col("rate") == r.name, found)).alias(r.name) for r in RATES])


def _spread(rate: Rate, q: Column) -> Column:
    return F.greatest(q["high"] - q["low"], F.lit(rate.least_spread))


def _blended(rate: Rate, own: Column, wider: Column) -> Column:
    """The quartiles of a group, drawn towards the wider group's the fewer documents it has; the wider group's where its own are far off."""
    shift = MAX_SHIFT * _spread(rate, wider)
    near = own["high"] <= wider["high"] + shift
    if rate.two_sided:
        near = near & (own["low"] >= wider["low"] - shift)
    share = F.when(near, own["n"] / (own["n"] + PRIOR_DOCUMENTS)).otherwise(0.0)
    mixed = lambda side: (share * own[side] + (1 - share) * wider[side]).alias(side)
    return F.struct(own["n"].alias("n"), mixed("low"), mixed("high"))


def fences(sketches: DataFrame) -> DataFrame:
    """The accepted range of each rate per (lang, source): the blended quartiles widened by three spreads."""
    def bounds(rate: Rate) -> Column:
        language, corpus = F.col("_language")[rate.name], F.col("_corpus")[rate.name]
        q = _blended(rate, F.col("_group")[rate.name], language if rate.by_language else _blended(rate, language, corpus))
        least = q["low"] - FENCE_WIDTH * _spread(rate, q) if rate.two_sided else F.lit(float("-inf"))
        return F.struct(least.alias("least"), (q["high"] + FENCE_WIDTH * _spread(rate, q)).alias("most")).alias(rate.name)

    rates = F.struct(*[r.name for r in RATES])
    groups = _quartiles(sketches, "lang", "source").select("lang", "source", rates.alias("_group"))
    languages = _quartiles(sketches, "lang").select(F.col("lang").alias("_lang"), rates.alias("_language"))
    # The corpus is one row.
    wider = F.broadcast(languages.crossJoin(F.broadcast(_quartiles(sketches).select(rates.alias("_corpus")))))
    return (groups.join(wider, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("lang", "source", *[bounds(r) for r in RATES]))


def judge(docs: DataFrame, text: str = "text", keep_text: bool = True) -> tuple[DataFrame, str]:
    """Every row of ``docs`` with its measures and verdict in one struct column; returns the column's name too.

    The struct holds the measures, ``base_failed`` and ``kept``. Null languages
    and sources form groups of their own. Rows that repeat are judged alike,
    and an empty table gives an empty result. The measures are stored once,
    since both the sketches and the verdicts need them; without ``keep_text``
    the text column is left out from there on.
    """
    name = free_name(docs, "quality")
    measured = docs.withColumn(name, measures(F.col(text)))
    measured = stored(measured if keep_text else measured.drop(text))
    # Stored, the fences have a known size: Spark broadcasts them while they are small, and texts stay where they are.
    limits = stored(fences(stored(rate_sketches(measured, name))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*[r.name for r in RATES]).alias("_fences")))
    left = measured.select(F.struct(*measured.columns).alias("_row"))
    joined = left.join(limits, F.col("_row.lang").eqNullSafe(F.col("_lang"))
                       & F.col("_row.source").eqNullSafe(F.col("_source")), "left")
    m = F.col("_row")[name]
    inside = reduce(lambda a, b: a & b, [
        _rate(r.name, m).between(F.col("_fences")[r.name]["least"], F.col("_fences")[r.name]["most"]) for r in RATES])
    failed = base_failed(m)
    verdict = F.struct(*[m[c].alias(c) for c in (*MEASURES, "n_lines")], failed.alias("base_failed"),
                       F.when(failed, False).otherwise(F.coalesce(inside, F.lit(True))).alias("kept"))
    return joined.select(*[F.col("_row")[c].alias(c) for c in measured.columns if c != name], verdict.alias(name)), name


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    judged, name = judge(docs)
    return judged.filter(F.col(name)["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the five measures, ``base_failed``, ``kept``."""
    judged, name = judge(documents(spark, tables_dir).select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select("doc_id", *[F.col(name)[c].alias(c) for c in (*MEASURES, "base_failed", "kept")])
