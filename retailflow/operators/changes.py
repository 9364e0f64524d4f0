"""Change feeds: net changes between snapshots and applying changes to tables.

A change row is a table row plus ``cdc_action`` (INSERT or DELETE),
``cdc_is_update`` and ``cdc_seq``.  An update arrives as a DELETE and an
INSERT with the same sequence number.  For each key the winning change is the
one with the highest sequence number, an INSERT beating a DELETE at equal
sequence; exact repeats count once.  Changes without a key never match.

Applying changes never rewrites rows in place: the new table is the old table
without the changed keys, plus the winning INSERT rows, cleaned by the same
function as a full load.  The result therefore equals a full rebuild from the
merged raw table, and applying the same changes twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.events import event_key
from retailflow.sources.tables import materialize

CDC = ("cdc_action", "cdc_is_update", "cdc_seq")
INSERT, DELETE = "INSERT", "DELETE"
# Up to so many keys are compared with a table directly; more get a bit table first, of at most so many bits.
FEW_KEYS, BITS_PER_KEY, MOST_BITS = 100_000, 16, 2 ** 26


def _key(changes: DataFrame, key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def change_key(feed_key) -> Callable[[DataFrame], Column]:
    """Key expression of a change feed: a column name, or the event id inside the JSON."""
    if feed_key == "event_id":
        return lambda df: event_key("raw")
    return lambda df: F.col(feed_key)


def changed_keys(changes: DataFrame, key: Column, name: str = "_key") -> DataFrame:
    """Distinct non-NULL keys of all change rows, DELETE and INSERT alike."""
    return changes.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()


def winning_changes(changes: DataFrame, key: Column) -> DataFrame:
    """One row per non-NULL key: its winning change (all columns plus ``_key``).

    Computed as a max over an ordered struct, which Spark combines map-side,
    so a key changed millions of times costs one row per task before the
    shuffle.  Remaining columns break ties so the pick is deterministic.
    """
    cols = changes.columns
    packed = F.struct(F.col("cdc_seq").alias("_seq"), (F.col("cdc_action") == INSERT).alias("_ins"),
                      *[F.col(c).alias(c) for c in cols])
    keyed = changes.select(key.alias("_key"), packed.alias("_p")).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(F.max("_p").alias("_w")).select(
        "_key", *[F.col(f"_w.{c}").alias(c) for c in cols])


def winning_inserts(changes: DataFrame, key: Column) -> DataFrame:
    """Winning changes that are INSERTs, as plain table rows (change columns dropped)."""
    won = winning_changes(changes, key)
    table_cols = [c for c in changes.columns if c not in CDC]
    return won.where(F.col("cdc_action") == INSERT).select(*table_cols)


def restrict(df: DataFrame, keys: DataFrame, df_key: str, how: str, key_col: str = "_key") -> DataFrame:
    """Semi or anti join of ``df`` with a one-column key set."""
    return df.join(keys, df[df_key] == keys[key_col], how).select(*[df[c] for c in df.columns])


@dataclass
class KeySet:
    """A stored one-column set of keys (column ``_key``), to pick a table's rows with or without one of them.

    Every task gets a small set whole, so that the table is not shuffled.
    A large set also has a bit table: each key sets two bits of one word, chosen by
    its hash.  Every task gets that table and finds rows that surely have none of the
    keys, so only the remaining rows are shuffled to meet the keys themselves.  The
    bit table's size is bounded; with too many keys it only finds fewer such rows.
    """
    keys: DataFrame
    bits: DataFrame | None = None
    size: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        stored = materialize(keys)
        count = stored.count()
        if count <= FEW_KEYS:
            return cls(stored)
        size = min(MOST_BITS, BITS_PER_KEY * count)
        word, mask = cls._place("_key", size)
        bits = stored.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
        return cls(stored, materialize(bits), size)

    @staticmethod
    def _place(column: str, size: int) -> tuple[Column, Column]:
        """The word of the bit table that a key belongs to, and the key's bits in it."""
        h = F.xxhash64(column)
        bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(63).cast("int"))
        return F.pmod(F.shiftright(h, 12), F.lit(-(-size // 64))), bit(0).bitwiseOR(bit(6))

    def _split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Rows that may have one of the keys, and those that surely have none."""
        word, mask = self._place(column, self.size)
        marked = (df.withColumns({"_place": word, "_mask": mask})
                  .join(F.broadcast(self.bits), F.col("_place") == F.col("_word"), "left"))
        possible = F.col(column).isNotNull() & (F.coalesce("_bits", F.lit(0)).bitwiseAND(F.col("_mask")) == F.col("_mask"))
        return marked.where(possible).select(*df.columns), marked.where(~possible).select(*df.columns)

    def semi(self, df: DataFrame, column: str) -> DataFrame:
        if self.bits is None:
            return restrict(df, F.broadcast(self.keys), column, "left_semi")
        return restrict(self._split(df, column)[0], self.keys, column, "left_semi")

    def anti(self, df: DataFrame, column: str) -> DataFrame:
        if self.bits is None:
            return restrict(df, F.broadcast(self.keys), column, "left_anti")
        possible, without = self._split(df, column)
        # Nearly all possible rows have a key and go.  The few others are found by that column alone, so whole rows stay put.
        strays = restrict(possible.select(column).distinct(), self.keys, column, "left_anti")
        return without.unionByName(KeySet.of(strays.select(F.col(column).alias("_key"))).semi(possible, column))

    def touched(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Rows that have one of the keys, perhaps with a few others, and the rest."""
        return (self.semi(df, column), self.anti(df, column)) if self.bits is None else self._split(df, column)


def merge_raw(raw: DataFrame, changes: DataFrame, key: Column) -> DataFrame:
    """The raw table after the changes: unchanged keys' rows plus winning INSERT rows."""
    keys = changed_keys(changes, key)
    kept = raw.withColumn("_k", key).join(keys, F.col("_k") == keys["_key"], "left_anti").drop("_k")
    return kept.unionByName(winning_inserts(changes, key))


def apply_changes(staged: DataFrame, changes: DataFrame, change_key_col: Column, staged_key: str,
                  clean: Callable[[DataFrame], DataFrame], place: Callable[[DataFrame], DataFrame] = lambda new: new
                  ) -> DataFrame:
    """New staged table: the old one without changed keys, plus cleaned winning INSERT rows.

    ``clean`` is the full-load cleaning function of the table, so an INSERT
    that fails cleaning leaves no row, exactly as a full rebuild would.
    ``place`` may distribute the new rows for the write that follows.
    """
    kept = KeySet.of(changed_keys(changes, change_key_col)).anti(staged, staged_key)
    return kept.unionByName(place(clean(winning_inserts(changes, change_key_col))))


def change_feed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Net changes that turn snapshot ``old`` into ``new``, compared as whole rows.

    Both snapshots are counted per row value in one aggregate (NULL equals
    NULL, repeats count), so no join is needed.  A value with more copies in
    ``old`` gives that many DELETE rows, one with more copies in ``new`` that
    many INSERT rows.  ``cdc_is_update`` marks keys with both a DELETE and an
    INSERT.
    """
    cols = old.columns
    tagged = (old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
              .unionByName(new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_old").alias("_o"), F.sum("_new").alias("_n"))
    diff = counts.where(F.col("_o") != F.col("_n"))
    action = F.when(F.col("_n") > F.col("_o"), F.lit(INSERT)).otherwise(F.lit(DELETE))
    rows = (diff.select(*cols, action.alias("cdc_action"),
                        F.explode(F.sequence(F.lit(1), F.abs(F.col("_n") - F.col("_o")))).alias("_copy"))
            .drop("_copy"))
    per_key = rows.groupBy(F.col(key).alias("_pk")).agg(
        (F.count_if(F.col("cdc_action") == DELETE) > 0).alias("_d"),
        (F.count_if(F.col("cdc_action") == INSERT) > 0).alias("_i"))
    joined = rows.join(per_key, rows[key].eqNullSafe(per_key["_pk"]), "left")
    return joined.select(*[rows[c] for c in cols], "cdc_action",
                         (per_key["_d"] & per_key["_i"]).alias("cdc_is_update"))
