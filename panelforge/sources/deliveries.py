"""Monthly Parquet deliveries, loaded past damaged files and completed once those are delivered again.

Each month is stored as a table of its own, and a small table records which file
it came from, by length and modification time. A later run loads only files
that it does not know. A file counts only if it can be read to its end: its month
is written as a whole or not at all.
"""

from __future__ import annotations

from collections import defaultdict
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.ingest import NoMonthLoaded
from panelforge.sources.monthly_files import month_in
from panelforge.sources.stored import file_stamps, newest_path, newest_version, write_version
from panelforge.sources.tables import SCHEMAS, Feed

AT_ONCE = 8
STATE = "month int, stamp string, status string, rows bigint"


class DamagedDelivery(RuntimeError):
    """A delivered file cannot be read to its end."""


def _load_month(spark: SparkSession, files: dict[str, tuple[int, int]], feed: Feed, month: int, path: str) -> tuple[str, int]:
    """Stores one month's files; returns its status and number of rows."""
    if not all(length for length, _ in files.values()):  # Spark skips files without any bytes
        return "damaged", 0
    try:
        rows = spark.read.schema(SCHEMAS[feed.table]).parquet(*files)
        write_version(rows.withColumn("month", F.lit(month)), path)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return "damaged", 0
    return "loaded", newest_version(spark, path).count()


def load_deliveries(spark: SparkSession, pattern: str, feed: Feed, months: tuple[int, ...], store: str,
                    tolerate_damaged: bool = False) -> DataFrame:
    """Loads the requested months that are new or delivered again, and reports on all: ``feed, month, status, rows``.

    The status is 'loaded', 'damaged' or 'missing'. Raises ``DamagedDelivery`` for
    a damaged file unless the caller tolerates it, and ``NoMonthLoaded`` when the
    store then holds none of the requested months.
    """
    found: dict[int, dict[str, tuple[int, int]]] = defaultdict(dict)
    for file, stamp in file_stamps(spark, pattern).items():
        found[month_in(file)][file] = stamp
    state = newest_version(spark, f"{store}/files")
    known = {} if state is None else {r["month"]: tuple(r) for r in state.collect()}
    stamps = {m: str(sorted(files.items())) for m, files in found.items()}
    new = [m for m in months if m in found and known.get(m, (m, None))[1] != stamps[m]]
    with ThreadPool(AT_ONCE) as pool:
        results = pool.map(lambda m: _load_month(spark, found[m], feed, m, f"{store}/month-{m}"), new)
    if (damaged := [m for m, (status, _) in zip(new, results) if status == "damaged"]) and not tolerate_damaged:
        raise DamagedDelivery(f"damaged: {[file for m in damaged for file in found[m]]}")
    known |= {m: (m, stamps[m], *result) for m, result in zip(new, results)}
    if not any(known[m][2] == "loaded" for m in months if m in known):
        raise NoMonthLoaded(f"no requested month loaded for feed {feed.name}")
    if new:
        write_version(spark.createDataFrame(list(known.values()), STATE).coalesce(1), f"{store}/files")
    report = [(feed.name, m, *(known[m][2:] if m in known else ("missing", 0))) for m in months]
    return spark.createDataFrame(report, "feed string, month int, status string, rows bigint")


def loaded_panel(spark: SparkSession, feed: Feed, store: str) -> DataFrame:
    """Every row of the months that the store holds, as delivered."""
    months = newest_version(spark, f"{store}/files").filter("status = 'loaded'").collect()
    return spark.read.schema(SCHEMAS[feed.table]).parquet(*[newest_path(spark, f"{store}/month-{r['month']}") for r in months])
