"""Helpers shared by the corpus operators: stored intermediate tables, words and let-bindings."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import table_path
from panelforge.sources.stored import stored_for_run as stored

# A word is a maximal run of characters other than the ASCII white space characters.
WHITE_SPACE = r"\x20\x09-\x0D"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+")
    return F.filter(parts, lambda w: w != "")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that clashes with no column of ``df`` (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ship(module_name: str) -> None:
    """Sends a module's functions to Python workers by value, so executors need not have the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship(__name__)

__all__ = ["WHITE_SPACE", "documents", "free_name", "let", "ship", "stored", "words_of"]
