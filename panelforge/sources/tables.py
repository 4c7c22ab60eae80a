"""Declared schemas of the bank's input tables and a checked reader.

Three monthly snapshot feeds (assets, deposits, behaviour) and four quarterly
entity extracts (milestones, profiles, rosters, labels). Every table is read
with its declared schema; a file whose columns or types differ is an error,
not a silent cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.session import table_path

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ASSET_SCHEMA = _schema(
    ("cust_no", _S), ("month", _I),
    *[(f"X{i}", _D) for i in range(1, 9)],
    ("loaded_at", _TS),
)
DEPOSIT_SCHEMA = _schema(("cust_no", _S), ("month", _I), ("C1", _D), ("C2", _D), ("loaded_at", _TS))
BEHAVIOUR_SCHEMA = _schema(
    ("cust_no", _S), ("month", _I),
    ("B1", _L), ("B2", _L), ("B3", _D), ("B4", _L), ("B5", _D), ("B6", _TS), ("B7", _L),
    ("loaded_at", _TS),
)

# Milestone dates used as features, amounts passed through, and unparsed text columns.
MILESTONE_DATES = ("E1", "E2", "E4", "E5", "E6", "E10", "E14", "E16", "E18")
MILESTONE_AMOUNTS = ("E15", "E17")
MILESTONE_TEXT = ("E3", "E7", "E8", "E9", "E11", "E12", "E13")
LIFE_EVENTS_SCHEMA = _schema(
    ("cust_no", _S), ("quarter", _S),
    *[(f"E{i}", _D if f"E{i}" in MILESTONE_AMOUNTS else _S if f"E{i}" in MILESTONE_TEXT else _TS)
      for i in range(1, 19)],
)

PROFILE_INT_COLUMNS = ("I2", "I6", "I16", "I18", "I20")
PROFILE_SCHEMA = _schema(
    ("cust_no", _S), ("quarter", _S),
    *[(f"I{i}", _I if f"I{i}" in PROFILE_INT_COLUMNS else _S) for i in range(1, 21)],
)
ROSTER_SCHEMA = _schema(("cust_no", _S), ("quarter", _S))
LABEL_SCHEMA = _schema(("cust_no", _S), ("quarter", _S), ("label", _I))

SCHEMAS = {
    "asset_snapshots": ASSET_SCHEMA,
    "deposit_snapshots": DEPOSIT_SCHEMA,
    "behaviour_snapshots": BEHAVIOUR_SCHEMA,
    "life_events": LIFE_EVENTS_SCHEMA,
    "customer_profiles": PROFILE_SCHEMA,
    "quarter_rosters": ROSTER_SCHEMA,
    "quarter_labels": LABEL_SCHEMA,
}


@dataclass(frozen=True)
class Feed:
    """A monthly snapshot feed: its short name, table and value columns."""

    name: str
    table: str
    values: tuple[str, ...]


ASSET_FEED = Feed("asset", "asset_snapshots", tuple(f"X{i}" for i in range(1, 9)))
DEPOSIT_FEED = Feed("deposit", "deposit_snapshots", ("C1", "C2"))
BEHAVIOUR_FEED = Feed("behaviour", "behaviour_snapshots", ("B1", "B2", "B3", "B4", "B5", "B6", "B7"))
FEEDS = (ASSET_FEED, DEPOSIT_FEED, BEHAVIOUR_FEED)


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(f"{field.name} is {found_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    extra = sorted(set(found_types) - set(declared.fieldNames()))
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, checking its stored schema against the declared one.

    The check reads only the Parquet footers. Columns come back in declared order.
    """
    path = table_path(tables_dir, name)
    declared = SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*declared.fieldNames())
