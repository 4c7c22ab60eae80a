"""Token counts of documents in flat token files without an index.

A token file is nothing but token ids of one width, each document followed by
an end id. Tasks read blocks of the files and find all end ids of a block at
once. A document may span blocks, so each block also reports how many documents
end in it and where the last one does; a prefix scan over those short reports
tells every block which document it begins in and where that one started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelforge.llm.byte_ranges import cut_into_ranges, open_file
from panelforge.llm.common import ship, stored

BLOCK_BYTES = 8 << 20


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, ordinal, first_token, n_tokens`` of every document in the token files (``path``, ``length``).

    ``ordinal`` counts the documents of a file from 0, ``first_token`` is the
    position of the document's first id, and ``n_tokens`` leaves the end id
    out, so an empty document has 0. Ids after a file's last end id belong to
    no finished document and are not reported.
    """
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    ids = np.frombuffer(file.read_at(row["end"] - row["start"], row["start"]), dtype=dtype)
                ends = np.flatnonzero(ids == end_id) + row["start"] // width
                yield pa.record_batch([pa.array([row["path"]]), pa.array([row["start"]]), pa.array([ends], pa.list_(pa.int64()))],
                                      names=["path", "start", "ends"])

    blocks = stored(cut_into_ranges(files, block_bytes // width * width).mapInArrow(scan, "path string, start long, ends array<long>"))
    before = W.partitionBy("path").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    reports = blocks.select("path", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    begun = reports.select("path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ordinal"),
                           F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("first"))
    return (blocks.join(begun, ["path", "start"])
            .select("path", "ordinal", "first", "ends", F.posexplode("ends").alias("i", "end"))
            .withColumn("first_token", F.when(F.col("i") == 0, F.col("first")).otherwise(F.get("ends", F.col("i") - 1) + 1))
            .select("path", (F.col("ordinal") + F.col("i")).alias("ordinal"), "first_token",
                    (F.col("end") - F.col("first_token")).alias("n_tokens")))


ship(__name__)
