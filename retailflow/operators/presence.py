"""Which keys occur in which tables, from one pass over each table.

Every row is filed under one or more keys (an order under its order id and its
customer id, say) and counted per key, table and day.  Rules that compare
tables then need no join: all they ask of a key is in its counts.  Counting
comes before any shuffle, so a key that holds a third of all rows weighs no
more than another; a key's list of days is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.audits import union_all


@dataclass(frozen=True)
class Source:
    """A table, the keys that its rows are filed under, and the conditions counted per row.

    ``keys`` maps kinds of keys to columns; conditions are counted under the first.
    """

    name: str
    table: DataFrame
    keys: dict[str, str]
    counts: dict[str, Column] = field(default_factory=dict)
    day: str | None = None


def _number(c: Column | int) -> Column:
    return (F.lit(c) if isinstance(c, int) else c).cast("long")


def presence(sources: Sequence[Source]) -> DataFrame:
    """One row per (kind, key): rows per table, counted conditions, and (day, rows) lists of dated tables.

    Columns are named for the tables and conditions; ``<table>_days`` holds the lists.
    A NULL key is one row per kind.
    """
    # A row counts only conditions of its own table, so the tables share columns and a task holds few numbers per key.
    shared = [f"_count{i}" for i in range(max(len(s.counts) for s in sources))]
    numbers = {s.name: number for number, s in enumerate(sources)}
    rows = []
    for s in sources:
        day = F.to_date(s.day) if s.day else F.lit(None).cast("date")
        entries = []
        for i, (kind, key) in enumerate(s.keys.items()):
            holds = [] if i else [F.when(c, 1).otherwise(0) for c in s.counts.values()]
            counted = [_number(c).alias(name) for c, name in zip(holds + [0] * (len(shared) - len(holds)), shared)]
            entries.append(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), F.lit(numbers[s.name]).alias("source"),
                                    day.alias("day"), *counted))
        rows.append(s.table.select(F.inline(F.array(*entries))))
    of = lambda s: F.col("source") == numbers[s.name]
    conditions = [F.sum(F.when(of(s), F.col(name)).otherwise(0)).alias(c) for s in sources for c, name in zip(s.counts, shared)]
    if not any(s.day for s in sources):  # without days one count per key is enough, and tasks hold half as much
        return union_all(rows).groupBy("kind", "key").agg(
            *[F.count_if(of(s)).alias(s.name) for s in sources], *conditions)
    by_day = union_all(rows).groupBy("kind", "key", "source", "day").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in shared])
    dated = F.struct("day", "rows")
    return by_day.groupBy("kind", "key").agg(
        *[F.sum(F.when(of(s), F.col("rows")).otherwise(0)).alias(s.name) for s in sources],
        *conditions,
        *[F.collect_list(F.when(of(s) & F.col("day").isNotNull(), dated)).alias(f"{s.name}_days")
          for s in sources if s.day])


def total(value: Column | str, kind: str | None = None) -> Column:
    """Sum over all keys, or those of one kind."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if kind is None else F.when(F.col("kind") == kind, value)), F.lit(0))


def unmatched(child: str, parent: str, kind: str) -> Column:
    """Rows of one table whose key is NULL or not in another table."""
    return total(F.when(F.col("key").isNull() | (F.col(parent) == 0), F.col(child)).otherwise(0), kind)


def earlier_pairs(child: str, parent: str) -> Column:
    """For one key: pairs of a row of each table where the child's day comes first."""
    none = F.lit(0).cast("long")
    before = lambda p: F.aggregate(F.filter(f"{child}_days", lambda c: c["day"] < p["day"]), none,
                                   lambda n, c: n + c["rows"])
    pairs = F.aggregate(f"{parent}_days", none, lambda n, p: n + p["rows"] * before(p))
    return F.when(F.col("key").isNotNull(), pairs).otherwise(0)


def report(by_key: DataFrame, figures: dict[tuple[str, ...], Column], names: Sequence[str], value: str) -> DataFrame:
    """One row per figure: its names, then its value."""
    one = by_key.agg(*[f.cast("long").alias(f"_{i}") for i, f in enumerate(figures.values())])
    rows = [F.struct(*[F.lit(part).alias(n) for n, part in zip(names, key)], F.col(f"_{i}").alias(value))
            for i, key in enumerate(figures)]
    return one.select(F.inline(F.array(*rows)))
