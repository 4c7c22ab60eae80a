"""Monthly deliveries as CSV files, one per month, whose headers may differ.

A sender adds, drops and reorders columns over time, and Spark matches the
columns of several CSV files by position. So files are grouped by header, each
group is read once with its own columns, and the groups are united by column
name; a column that a file lacks is null there. The month stands only in the
file's name, as in ``behavior_m7.csv``, and comes from Spark's file metadata.

Values are read as text and then converted strictly. Blank text, and NaN in
number columns, is null; any other text that does not fit its column's type is an
error that names the file, the column and the value. Text columns keep every
character, line breaks included. For their sake Spark reads a file in one task, so a
very large month should come as several files (``behavior_m7_1.csv``, ...).
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.columns import period_of_month
from panelforge.sources.stored import matching_paths
from panelforge.sources.tables import SCHEMAS, Feed, SchemaMismatch

MONTH_IN_NAME = r"_m(\d{1,2})(?:_\d+)?\.[a-z]+$"
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "enforceSchema": False, "mode": "FAILFAST", "maxCharsPerColumn": -1}


def month_in(file_name: str) -> int | None:
    """The month that a delivery's file name states; None when it states none."""
    found = re.search(MONTH_IN_NAME, file_name)
    return int(found[1]) if found else None


def converted(text: Column, dtype: T.DataType, where: Column) -> Column:
    """The text as a value of ``dtype``: null where it is blank, and an error that starts with ``where`` where it does not fit."""
    if isinstance(dtype, T.StringType):
        return F.nullif(text, F.lit(""))
    bare = F.trim(text)
    missing = text.isNull() | (bare == "")
    if isinstance(dtype, T.NumericType):
        missing = missing | (F.lower(bare) == "nan")
    value = text.try_cast(dtype)
    problem = F.raise_error(F.concat(where, F.lit(f": no {dtype.simpleString()}: "), text)).cast(dtype)
    return F.when(missing, F.lit(None).cast(dtype)).when(value.isNotNull(), value).otherwise(problem)


def _headers(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each distinct header; only the first lines are read."""
    found = defaultdict(list)
    for file in files:
        found[tuple(spark.read.options(**CSV_FORMAT).csv(file).columns)].append(file)
    return found


def read_monthly_files(spark: SparkSession, pattern: str, feed: Feed) -> DataFrame:
    """All deliveries of a feed that match ``pattern``, as one typed panel: the feed's columns, with ``period`` after ``month``.

    Every delivered row is there, repeats included. Raises ``FileNotFoundError``
    when no file matches, and ``SchemaMismatch`` for a file with an undeclared
    column, without the customer or delivery time, or without a month in its name.
    """
    declared = {f.name: f.dataType for f in SCHEMAS[feed.table].fields if f.name != "month"}
    files = matching_paths(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no delivery matches {pattern}")
    if nameless := [f for f in files if month_in(f) is None]:
        raise SchemaMismatch(f"no month in the names of {nameless}")
    groups = []
    for header, members in _headers(spark, files).items():
        if (unknown := set(header) - set(declared)) or not {"cust_no", "loaded_at"} <= set(header) or len(set(header)) < len(header):
            raise SchemaMismatch(f"{members}: the header is {list(header)}" + f", undeclared {sorted(unknown)}" * bool(unknown))
        text = spark.read.options(**CSV_FORMAT).schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(members)
        name = F.col("_metadata.file_name")
        month = F.regexp_extract(name, MONTH_IN_NAME, 1).cast("int").alias("month")
        groups.append(text.select(month, *[converted(F.col(c), declared[c], F.concat(name, F.lit(f", {c}"))).alias(c) for c in header]))
    panel = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    absent = {c: F.lit(None).cast(t) for c, t in declared.items() if c not in panel.columns}
    return panel.withColumns(absent).select("cust_no", "month", period_of_month("month").alias("period"), *feed.values, "loaded_at")
