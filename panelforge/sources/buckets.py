"""Tables stored in hash buckets, sorted within them: joins and groupings on the bucket keys need no shuffle.

A bucketed table is a plain folder of Parquet files. Spark keeps bucketing in
its catalog, so the folder is entered there for the moment of writing or
opening it, under a name of its own, and leaves nothing behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(rows: DataFrame, path: str, keys: Sequence[str], buckets: int, dealt: bool = False) -> None:
    """Writes ``rows`` to the new folder ``path``, one sorted file per bucket.

    ``dealt`` says that the rows already lie in tasks by bucket, as the result
    of joining tables with the same buckets does, and need no shuffle.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    placed = rows if dealt else rows.repartition(buckets, *keys)
    placed.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` stored with this schema and these keys and buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    listed = ", ".join(f"`{k}`" for k in keys)
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({listed}) SORTED BY ({listed}) "
              f"INTO {buckets} BUCKETS LOCATION '{place}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the folder stays: it belongs to the table's owner, not to the catalog
    return table
