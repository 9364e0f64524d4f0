"""Reading and writing layer tables.

A layer lives under a root folder; table ``name`` is stored at
``<root>/<name>.parquet``.  Tables are rewritten whole: a new version of a
table is always written to a folder that the same job does not read, because
overwriting a path while reading it loses data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources import schemas


# Stored tables are mostly ids and repeated words, which this codec holds in much less room than Parquet's default.
CODEC = "zstd"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a layer, with a declared schema when one is given."""
    reader = spark.read
    if schema is None:
        schema = (schemas.RAW.get(name) or schemas.CHANGE.get(name)
                  or schemas.STG.get(name) or schemas.CURATED.get(name))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed raw table or change feed with its declared schema."""
    schema = schemas.RAW.get(name) or schemas.CHANGE[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str,
                    names: Iterable[str] = schemas.RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write a table and return a DataFrame that reads it back.

    Reading back cuts the lineage: later steps start from the stored rows.
    """
    path = table_path(root, name)
    df.write.mode(mode).parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform(df: DataFrame, schema: T.StructType, widths: dict[str, int] | None = None,
            table: str = "table") -> DataFrame:
    """Coerce a result to declared columns and types; over-long text fails the job.

    Casts follow the session's ANSI rules, so a value that does not fit its
    type fails as well.
    """
    widths = widths or {}
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        width = widths.get(field.name)
        if width is not None:
            too_long = F.raise_error(F.lit(f"{table}.{field.name} is longer than {width} characters"))
            c = F.when(F.length(c) > width, too_long.cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    The session setting ``spark.checkpoint.dir`` is used; nothing is invented,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's written tables, inside the checkpoint folder."""
    return f"{checkpoint_root(spark)}/retailflow/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame in the shared checkpoint folder and continue from the stored rows.

    Used where later steps must see exactly the same rows, for example before
    numbering rows: the rows are computed once, written as Parquet (one job),
    and every later read sees that file set even if an executor is lost.
    """
    path = scratch_root(df.sparkSession, "stored")
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
