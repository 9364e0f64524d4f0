"""Benchmark leaks, found by question templates.

A leaked question is often re-parameterised: the same sentence with other
numbers, names or units.  Texts are therefore reduced to templates in which
these become typed placeholders, and a document leaks an item when it holds
most of the item's template windows (five words each).  Within one place of a
document, a name or unit of the item stands for one value of the document, the
one found most often; windows that hold another value there do not count, unless
they repeat the item word for word.  Equal numbers may stand for different ones.
Names are known by their capitals, which a copy may lack or have everywhere, so
windows are also compared as plain lower-case words.

The windows of the items go through a fixed-size filter first, so only windows
that probably match leave their document; the exact join decides.  All steps
are Spark expressions.

Defined results for odd input: null and empty texts match nothing; an item
shorter than one window is found where it is a document's whole text, since so
few words prove nothing inside a longer one; repeated items are found each by
their own id; windows that hold nothing but placeholders, such as rows of
numbers, are compared by their values as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.membership import key_filter, may_hold
from retailflow.sources.tables import materialize, table_path

WINDOW = 5
SIMILARITY = 0.8
# Measurement units that may follow a number, and words that stand for numbers.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "g", "kg", "mg", "lb", "pounds", "ml", "l",
         "litres", "liters", "s", "sec", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "usd", "eur", "dollars", "cents", "euros", "percent", "degrees")
NUMBER_WORDS = ("two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
                "twenty", "thirty", "forty", "fifty", "hundred", "thousand", "million")
# Private-use characters mark a slot's type in front of its value.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"


def _marked(text: Column) -> Column:
    """Text whose numbers, units and names carry a mark in front."""
    clean = F.regexp_replace(text, "[\ue000-\ue002]", " ")
    named = F.regexp_replace(clean, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    return F.when(clean.rlike(r"[0-9]"), F.regexp_replace(
        named, r"(?<![\p{L}\p{N}.,])(?=[0-9])|(?<=[0-9])(?=\p{L})", f" {NUMBER}")).otherwise(named)


def words(text: Column) -> Column:
    """Lower-case words; slots keep their value behind the mark of their type."""
    found = F.regexp_extract_all(F.lower(_marked(text)), F.lit("[\ue000-\ue002]?[\\p{L}\\p{N}]+(?:[.,][0-9]+)*"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _template(word: Column) -> Column:
    """A word's form in the template: its type for a slot, else the word."""
    bare = F.ltrim(word, F.lit(NUMBER))
    return (F.when(bare.isin(*UNITS), F.lit(UNIT))
            .when(word.startswith(NUMBER) | word.isin(*NUMBER_WORDS), F.lit(NUMBER))
            .when(word.startswith(NAME), F.lit(NAME)).otherwise(word))


def _windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per text: its words and, for each window, a hash of its template and one of its plain words."""
    split = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("words"))
    split = split.select("key", "words", F.transform("words", _template).alias("form"), F.transform(
        "words", lambda w: F.translate(w, NUMBER + UNIT + NAME, "")).alias("plain"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("form") - WINDOW + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("form", i, WINDOW)).alias("window"),
        F.xxhash64(F.slice("plain", i, WINDOW)).alias("plain")))
    return split.select("key", "words", F.when(F.size("form") > 0, hashes).alias("windows"))


def _slots(words_: str, at: Column) -> Column:
    """The values in the slots of the window at a place, with their place in the window."""
    window = F.slice(F.col(words_), at, WINDOW)
    return F.filter(F.transform(window, lambda w, i: F.struct(i.alias("i"), w.alias("value"))),
                    lambda s: _template(s["value"]) != s["value"])


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct template windows of each item with their slot values, and how many the item has.

    Each comes once under its template's hash and once under that of every wording it has in the item (``exact``).
    """
    each = (_windows(items, item_id, text).select("key", "words", F.explode("windows").alias("w"))
            .select(F.col("key").alias("item_id"), "w.window", "w.plain", "w.at", _slots("words", F.col("w.at")).alias("slots"),
                    F.least(F.size("words"), F.lit(WINDOW)).alias("length")))
    # A template of placeholders alone would meet any numbers; such a window is known by its values.
    each = each.withColumn("bare", F.size("slots") == F.col("length")).withColumn(
        "window", F.when(F.col("bare"), F.col("plain")).otherwise(F.col("window")))
    firsts = each.groupBy("item_id", "window").agg(
        F.min_by(F.struct("at", "slots"), "at").alias("first"), F.collect_set("plain").alias("plain"))
    sizes = firsts.groupBy("item_id").agg(F.count("window").alias("n_windows"))
    return (firsts.join(sizes, "item_id")
            .select("item_id", "first", "plain", "n_windows", F.explode(F.array_union(F.array("window"), "plain")).alias("window"))
            .select("item_id", "window", F.array_contains("plain", F.col("window")).alias("exact"), "first.at", "first.slots", "n_windows"))


def _consistent(met: Column) -> Column:
    """Places of the windows of one copy that are exact or agree with what each name and unit mostly stands for."""
    pairs = F.flatten(F.transform(met, lambda w: w["pairs"]))
    different = F.array_distinct(pairs)
    items = F.array_distinct(F.transform(pairs, lambda p: p["item"]))

    def most_often(item: Column) -> Column:
        return F.array_max(F.transform(F.filter(different, lambda p: p["item"] == item), lambda p: F.struct(
            F.size(F.filter(pairs, lambda q: q == p)).alias("n"), p.alias("pair"))))["pair"]

    # An array of one element, so that the choice is made once for all windows.
    agreeing = F.transform(F.array(F.transform(items, most_often)), lambda chosen: F.filter(
        met, lambda w: w["exact"] | F.forall(w["pairs"], lambda p: F.array_contains(chosen, p))))[0]
    return F.transform(F.when(F.size(different) == F.size(items), met).otherwise(agreeing), lambda w: w["at"])


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds the item, with the share of its windows found."""
    wanted = materialize(item_windows(items, item_id, text))
    cut = _windows(docs, doc_id, text).withColumn("filter", key_filter(wanted, "window"))
    hits = (cut.select("key", "words", F.explode(F.filter(
                "windows", lambda w: may_hold(F.col("filter"), w["window"]) | may_hold(F.col("filter"), w["plain"]))).alias("w"))
            .select(F.col("key").alias("doc_id"), F.array_distinct(F.array("w.window", "w.plain")).alias("hashes"),
                    F.col("w.at").alias("doc_at"), _slots("words", F.col("w.at")).alias("doc_slots"))
            .select("doc_id", F.explode("hashes").alias("window"), "doc_at", "doc_slots"))
    met = hits.join(wanted, "window")
    pairs = F.filter(F.transform(F.arrays_zip("slots", "doc_slots"), lambda s: F.struct(
        s["slots"]["value"].alias("item"), s["doc_slots"]["value"].alias("doc"))), lambda p: _template(p["item"]) != NUMBER)
    pairs = F.when(F.col("exact"), F.array().cast("array<struct<item:string,doc:string>>")).otherwise(pairs)
    # Windows of one copy of an item lie at one distance from the item's own places.
    copies = (met.groupBy("doc_id", "item_id", "n_windows", (F.col("doc_at") - F.col("at")).alias("shift"))
              .agg(F.collect_list(F.struct("at", "exact", pairs.alias("pairs"))).alias("met"))
              .withColumn("places", _consistent(F.col("met"))))
    return (copies.select("doc_id", "item_id", "n_windows", F.explode("places").alias("at"))
            .groupBy("doc_id", "item_id", "n_windows").agg(F.count_distinct("at").alias("found"))
            .select("doc_id", "item_id", (F.col("found") / F.col("n_windows")).alias("share"))
            .where(F.col("share") >= similarity))


def remove_leaking(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = find_leaks(docs, items, doc_id, **options).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(leaking, doc_id, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return find_leaks(spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "benchmark")))
