"""Byte ranges of files in shared storage, and their reading inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import ship

RANGES_PER_TASK = 4


def files_in(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``path`` and ``length`` of the files in a folder; their contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "length")


def cut_into_ranges(files: DataFrame, size: int) -> DataFrame:
    """``path, start, end`` of ranges of ``size`` bytes, dealt evenly to tasks. Empty files have none."""
    ranges = (files.filter("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("start"))
              .select("path", "start", F.least(F.col("start") + size, "length").alias("end")))
    tasks = files.agg(F.sum(F.ceil(F.col("length") / size))).first()[0] or 0
    return ranges.repartition(max(1, -(-int(tasks) // RANGES_PER_TASK)))


def open_file(path: str, write: bool = False):
    """Opens a file by its URI (``file:``, ``s3:``, ``gs:``, ``hdfs:``) or plain path."""
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_output_stream(name, compression=None) if write else system.open_input_file(name)


ship(__name__)
