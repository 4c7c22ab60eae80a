"""SimHash near-duplicate detection with pivot distance tables.

A document's fingerprint has 64 bits; a bit is set when over half of the
document's word-shingle hashes have it set. Two documents are linked when their
fingerprints differ in at most two bits, and linked documents form groups.

Only distinct fingerprints are compared. The bits are cut into six bands. Two
fingerprints that differ in two bits agree in at least four of them, so they
meet in a bucket for one of the fifteen choices of four bands. Those 42 bits
keep buckets small in corpora of any size. In a bucket, a table holds each
fingerprint's Hamming distances to fixed reference fingerprints. Distances to
any reference differ by no more than the two fingerprints themselves do, so a
pair whose coordinates differ by more than two is discarded, and the survivors
are verified bit by bit.

Only large groups of near copies crowd a bucket. Those take a second exact way
whose work grows in proportion to their fingerprints: two fingerprints differ
in at most two bits exactly when some value lies within one bit of both, so each
fingerprint is sent to the 65 values around it, and those that meet are linked
in a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, ship, stored
from panelforge.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BANDS = [sum(1 << bit for bit in range(64 * i // 6, 64 * (i + 1) // 6)) for i in range(6)]
CHOICES = [sum(four) for four in combinations(BANDS, 4)]
CROWDED = 1000
REFERENCES = np.random.default_rng(2024).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Shingles count as often as they occur. A text of fewer words than a shingle
    is one shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)])) if len(words) >= width else [b" ".join(words)]
    n = max(len(words) - width + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(2)), dtype=np.uint64, count=batch.num_rows)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], names=["doc_id", "text_hash", "fp"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, fp`` per row of ``docs``; ``fp`` holds the 64 bits as a long, and the hash tells texts under one id apart."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_fingerprint_batches, "doc_id long, text_hash long, fp long"))


def near_pairs(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with equal keys whose fingerprints differ in at most ``MAX_BITS`` bits.

    ``keys`` must be sorted. Row i is compared with row i+1, then i+2 and so on
    while any pair at that distance shares its key.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    left, right = [], []
    for step in range(1, len(keys)):
        i = np.flatnonzero(keys[:-step] == keys[step:])
        if not len(i):
            break
        for pivot in range(len(REFERENCES)):
            i = i[np.abs(table[i, pivot] - table[i + step, pivot]) <= MAX_BITS]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= MAX_BITS]
        left.append(i)
        right.append(i + step)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.array([], int), np.array([], int))


def _linked_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets; rows arrive sorted by bucket, and a bucket cut by a batch's end is carried over."""
    keys, prints = np.array([], np.int64), np.array([], np.uint64)

    def links(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        a, b = near_pairs(k, p)
        return pa.record_batch([pa.array(p[a].view(np.int64)), pa.array(p[b].view(np.int64))], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        yield links(keys[:whole], prints[:whole])
        keys, prints = keys[whole:], prints[whole:]
    yield links(keys, prints)


def _bucket_keys(fp: Column) -> Column:
    """One number per choice of four bands. Where two buckets share a number by chance, the pivot table still tells them apart."""
    signed = [c - (1 << 64) if c >> 63 else c for c in CHOICES]
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(c).cast("long"))) for i, c in enumerate(signed)])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the column ``fp`` of distinct fingerprints as all near pairs would."""
    placed = stored(distinct.select("fp", F.explode(_bucket_keys(F.col("fp"))).alias("bucket")))
    sizes = stored(placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    shared = placed.join(sizes, "bucket")
    sorted_buckets = (shared.filter(F.col("members") <= CROWDED).select("bucket", "fp")
                      .repartition("bucket").sortWithinPartitions("bucket"))
    compared = sorted_buckets.mapInArrow(_linked_batches, "a long, b long")
    around = F.array(F.lit(0).cast("long"), *[F.lit(v).cast("long") for v in np.left_shift(np.int64(1), np.arange(64)).tolist()])
    crowded = shared.filter(F.col("members") > CROWDED).select("fp").distinct()
    met = (crowded.select("fp", F.explode(F.transform(around, lambda bit: bit.bitwiseXOR(F.col("fp")))).alias("middle"))
           .groupBy("middle").agg(F.collect_list("fp").alias("near")).filter(F.size("near") > 1))
    chained = met.select(F.get("near", F.lit(0)).alias("a"), F.explode("near").alias("b")).filter("a != b")
    return compared.union(chained).distinct()


def _grouped(docs: DataFrame) -> DataFrame:
    """The fingerprints of ``docs`` with their group: ``component``, and its least id as ``component_id``."""
    hashed = stored(fingerprints(docs))
    distinct = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    components = stored(connected_components(near_links(distinct)))
    grouped = distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left")
    named = F.coalesce("component", "fp")
    least = grouped.groupBy(named.alias("component")).agg(F.min("first_id").alias("component_id"))
    table = stored(grouped.select("fp", named.alias("component")).join(least, "component").select("fp", "component", "component_id"))
    return hashed.join(table, "fp")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fp, component_id`` per row of ``docs``; a group is named by its least ``doc_id``.

    Rows that repeat an id are grouped by their own texts. A row without an id
    has a fingerprint, and its group's id comes from the other members (null if
    there are none).
    """
    return _grouped(docs).select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, one row with the least id stays.

    Columns are unchanged. Rows are told apart by id and text: of a row that is
    there several times one stays, and a text of its own stays under an id that
    other texts share. Rows without an id stay.
    """
    key = ["doc_id", "text_hash"]
    rows = stored(_grouped(docs).filter("doc_id is not null").groupBy(*key, "component").agg(F.count("*").alias("copies")))
    first = rows.groupBy("component").agg(F.min(F.struct(*key, "copies")).alias("first")).select("first.*")
    single = first.filter("copies = 1").select(*key)
    gone = stored(rows.select(*key).join(single, key, "left_anti"))
    repeated = stored(first.filter("copies > 1").select(*key))
    names = [free_name(docs, c) for c in ("_doc_id", "_text_hash")]

    def matching(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys.toDF(*names), (F.col("doc_id") == F.col(names[0])) & (F.xxhash64("text") == F.col(names[1])), how)

    kept = matching(gone, "left_anti")
    return kept if repeated.isEmpty() else kept.union(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    groups = duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


ship(__name__)
