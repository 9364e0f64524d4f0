"""Operational jobs: environment copies and row samples for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources import schemas
from retailflow.sources.tables import read_raw, read_table, scratch_root, table_path


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes; equal tables have equal ones in whatever order their rows lie.

    Each task adds up its own rows, so no row is shuffled.  NULL does not
    change a hash, so where the NULLs are is hashed as well.
    """
    parts = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def copy_environment(spark: SparkSession, source_root: str, target_root: str | None = None,
                     tables=schemas.ALL_SOURCE_TABLES) -> DataFrame:
    """Copy every table of one environment root into another, replacing what it held.

    Each table is read and written by the executors (no row passes through
    the driver), then checked: the stored copy must have the fingerprint of its
    source, or the job fails.  Returns (table_name, row_count) of the copy.
    """
    target_root = target_root or scratch_root(spark, "environment")
    counts = []
    for name in tables:
        src = read_raw(spark, source_root, name)
        src.write.mode("overwrite").parquet(table_path(target_root, name))
        copied = fingerprint(read_table(spark, target_root, name, src.schema))
        if copied != fingerprint(src):
            raise RuntimeError(f"copy of {name} differs from its source")
        counts.append((name, copied[0]))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` existing rows (fewer if the table is smaller), columns unchanged."""
    return df.limit(n)


def sample_raw_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return sample_rows(read_raw(spark, root, "raw_orders"), n)


COPY_ENVIRONMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schemas.ALL_SOURCE_TABLES)
