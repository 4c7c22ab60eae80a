"""Writes documents as flat files of token ids, each document closed by an end id."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from panelforge.llm.byte_ranges import open_file
from panelforge.llm.common import ship, stored
from panelforge.sources.stored import folder_for_run

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 50256


def write_token_files(docs: DataFrame, ranks_path: str) -> tuple[DataFrame, DataFrame]:
    """Writes a token file per task; returns the files and which document is which in each."""
    folder = folder_for_run(docs.sparkSession, create=True)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("flat", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        name, ordinal, length = f"{folder}/{uuid.uuid4().hex}.bin", 0, 0
        with open_file(name, write=True) as file:
            for batch in batches:
                for text in batch.column(1):
                    length += file.write(np.array([*encoding.encode_ordinary(text.as_py() or ""), END_ID], dtype="<u2").tobytes())
                n = batch.num_rows
                yield pa.record_batch([pa.array([name] * n, pa.string()), pa.array(range(ordinal, ordinal + n), pa.int64()), batch.column(0),
                                       pa.array([length] * n, pa.int64())], names=["path", "ordinal", "doc_id", "length"])
                ordinal += n

    rows = stored(docs.select("doc_id", "text").mapInArrow(write, "path string, ordinal long, doc_id long, length long"))
    return rows.groupBy("path").agg({"length": "max"}).withColumnRenamed("max(length)", "length"), rows.drop("length")


ship(__name__)
