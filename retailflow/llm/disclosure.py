"""Personal data: literal identifiers, and the words that give them away.

Two kinds of span are found in every text:

* **identifiers** - mail addresses, IPv4 addresses, payment cards and phone
  numbers, found by pattern and checked (octet range, Luhn digit, digit count);
* **telling terms** - words that, over the whole corpus, occur almost only in
  documents with one particular identifier, wherever they stand in them.  For a term ``t`` and an identifier ``e`` the
  pointwise mutual information ``log2(N * n(t,e) / (n(t) * n(e)))`` says how many
  bits seeing ``t`` gives away about ``e``; its normalised form is 1 when each
  occurs only with the other.  Terms past the threshold are disclosing.

``sanitise`` generalises identifiers to their kind (``<email>``) and removes
telling terms.  Everything is built from Spark's own functions.

Defined results for odd input: a null text counts as empty and stays null when
sanitised; repeated rows are judged alike; an empty table gives an empty table;
further columns are kept, whatever their names (the functions work on one text
column and one id column and add only columns they are told to add).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.membership import key_filter, may_hold
from retailflow.sources.tables import materialize, table_path

# A match begins where a run of its first character class begins, or where the
# previous match ended, which finds what an unanchored search finds without
# trying every start inside a long run.  Possessive repeats keep it linear.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap conditions that every match of the kind meets; other texts are not searched.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
KINDS = tuple(PATTERNS)
TERM = "term"
CONTENT = ("content_a", "content_b")  # hashes that together name a text
SLICE = 256  # spans folded into one list before it is stored with the others


@dataclass(frozen=True)
class Thresholds:
    """When a term discloses an identifier.

    texts: different texts in which the two must meet, so that copies of one
    text prove nothing; information: normalised mutual information from 0 to 1.
    """

    texts: int = 3
    information: float = 0.8


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _in_slices(values: Column, start: Column, step) -> Column:
    """Fold an array, ``SLICE`` elements at a time: ``step(state, slice)`` for each slice in turn."""
    whole = F.transform(F.array(values), lambda v: F.aggregate(  # a variable, so that the values are computed once
        F.sequence(F.lit(0), F.floor((F.size(v) - 1) / SLICE).cast("int")), start,
        lambda acc, i: step(acc, F.slice(v, i * SLICE + 1, F.lit(SLICE)))))
    return F.get(whole, F.lit(0))


def matches(text: Column, pattern: Column) -> Column:
    """All matches with their places: array of (start, end, value).

    Splitting at the matches gives the text between them, so places follow from
    running lengths.  Places count code points; the end is exclusive.  Each
    slice of the matches has a list of its own, so that long lists are not
    copied for every match.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap"))
    span = "array<struct<start:int,end:int,value:string>>"

    def place(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), acc["spans"])
                        .otherwise(F.concat(acc["spans"], F.array(one))).alias("spans"))

    def slice_of(acc: Column, part: Column) -> Column:
        first = F.struct(acc["at"].alias("at"), F.expr(f"CAST(array() AS {span})").alias("spans"))
        placed = F.array(F.aggregate(part, first, place))
        return F.get(F.transform(placed, lambda p: F.struct(
            p["at"].alias("at"), F.concat(acc["lists"], F.array(p["spans"])).alias("lists"))), F.lit(0))

    return F.flatten(_in_slices(pairs, F.expr(f"struct(0 AS at, CAST(array() AS array<{span}>) AS lists)"), slice_of)["lists"])


def _no_spans() -> Column:
    return F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")


def identifiers(text: Column, kind: str) -> Column:
    """Checked spans of one kind, leftmost and without overlap; empty for null."""
    spans = F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _holds(kind, s["value"]))
    return F.when(text.rlike(_HINT[kind]), spans).otherwise(_no_spans())


def _with_identifiers(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows as they are in ``row``, and beside them id, text and one array of spans per kind."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       *[identifiers(F.col(text), k).alias(k) for k in KINDS])


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, text and one array of spans per kind."""
    return _with_identifiers(docs, doc_id, text).drop("row")


def _terms(text: Column) -> Column:
    """Distinct lower-case words of three letters or more."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 2))


def _content() -> list[Column]:
    """Two hashes that together name a text."""
    return [F.xxhash64(F.lit(seed), F.col("text")).alias(c) for seed, c in enumerate(CONTENT)]


def _entities(kind: str) -> Column:
    """Hashes that name the identifiers of one kind."""
    return F.transform(F.col(kind), lambda s: F.xxhash64(F.lit(kind), F.lower(s["value"])))


def telling_terms(found: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Terms that disclose an identifier, with the information they carry.

    ``found`` is the result of ``find_identifiers``.  Counts cover all documents.
    """
    # The words of an identifier itself are left out; equal texts are read once.
    outside = _masked(F.col("text"), _labelled(KINDS), F.lit(" "))
    texts = materialize(
        found.select("text", F.array_distinct(F.concat(*map(_entities, KINDS))).alias("entities"), outside.alias("outside"))
        .where(F.size("entities") > 0)
        .select(*_content(), "entities", _terms(F.col("outside")).alias("terms"))
        .groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("docs"), F.first("entities").alias("entities"),
                                F.first("terms").alias("terms")))
    entities = materialize(texts.select("docs", F.explode("entities").alias("entity")).groupBy("entity")
                           .agg(F.sum("docs").alias("entity_docs"), F.count("docs").alias("texts"))
                           .where(F.col("texts") >= limits.texts).drop("texts"))
    met = (texts.select("docs", "terms", F.explode("entities").alias("entity")).join(entities, "entity")
           .select("docs", "entity", "entity_docs", F.explode("terms").alias("term"))
           .groupBy("term", "entity", "entity_docs").agg(F.sum("docs").alias("together"), F.count("docs").alias("texts"))
           .where(F.col("texts") >= limits.texts))
    terms = (found.select(F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("term").agg(F.count("term").alias("term_docs")).where(F.col("term_docs") >= limits.texts))
    total = found.agg(F.count(F.lit(1))).scalar()
    share = F.least(F.col("together"), F.col("term_docs"), F.col("entity_docs")) / total
    bits = F.log2(share * total * total / (F.col("term_docs") * F.col("entity_docs")))
    return (met.join(terms, "term")
            .withColumn("information", F.when(share >= 1, F.lit(0.0)).otherwise(bits / -F.log2(share)))
            .where(F.col("information") >= limits.information)
            .groupBy("term").agg(F.max("information").alias("information")))


def _with_disclosures(found: DataFrame, limits: Thresholds) -> DataFrame:
    """Add the spans of telling terms to documents with identifiers; what a text discloses depends on it alone."""
    telling = materialize(telling_terms(found, limits).withColumn("key", F.xxhash64("term")))
    words = found.select(*_content(), _terms(F.col("text")).alias("terms"), key_filter(telling, "key").alias("filter"))
    held = (words.select(*CONTENT, F.explode(F.filter(
                "terms", lambda t: may_hold(F.col("filter"), F.xxhash64(t)))).alias("term"))
            .join(telling.select("term"), "term")
            .groupBy(*CONTENT).agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_set("term"), "|"),
                                            F.lit(r")(?!\p{L})")).alias("pattern")))
    spans = F.when(F.col("pattern").isNotNull(), matches(F.col("text"), F.col("pattern"))).otherwise(_no_spans())
    return found.select("*", *_content()).join(held, list(CONTENT), "left").select(*found.columns, spans.alias(TERM))


def find_disclosures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     limits: Thresholds = Thresholds()) -> DataFrame:
    """``find_identifiers`` plus the spans of telling terms, in column ``term``."""
    return _with_disclosures(find_identifiers(docs, doc_id, text), limits)


def _labelled(kinds: tuple[str, ...]) -> Column:
    """Spans of several kinds in one array, by start and then kind."""
    def ranked(rank: int, kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[ranked(i, k) for i, k in enumerate(kinds)]))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column, instead: Column | None = None) -> Column:
    """The text with each span replaced, by its kind if nothing else is given.

    Overlapping spans are merged under the first one's kind.
    """
    start = F.expr("struct(0 AS at, CAST(array() AS array<string>) AS parts)")

    def slice_of(acc: Column, part: Column) -> Column:
        """Replace one slice of the spans in the stretch of text that they cover."""
        end = F.greatest(acc["at"], F.array_max(F.transform(part, lambda s: s["end"])))
        stretch = F.array(F.struct(end.alias("end"), F.substring(text, acc["at"] + 1, end - acc["at"]).alias("text")))

        def replace(here: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                gap = F.substring(here["text"], inner["at"] - acc["at"] + 1, s["start"] - inner["at"])
                mark = (F.when(s["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
                        if instead is None else instead)
                fresh = F.struct(s["end"].alias("at"), F.concat(inner["parts"], F.array(gap, mark)).alias("parts"))
                longer = F.struct(F.greatest(inner["at"], s["end"]).alias("at"), inner["parts"].alias("parts"))
                return F.when(s["start"] >= inner["at"], fresh).otherwise(longer)

            first = F.struct(acc["at"].alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
            done = F.aggregate(part, first, step, lambda inner: F.array_join(inner["parts"], ""))
            return F.struct(here["end"].alias("at"), F.concat(acc["parts"], F.array(done)).alias("parts"))

        return F.get(F.transform(stretch, replace), F.lit(0))

    done = F.array(_in_slices(spans, start, slice_of))
    joined = F.transform(done, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(F.get(joined, F.lit(0)))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             limits: Thresholds = Thresholds()) -> DataFrame:
    """The documents with identifiers generalised and telling terms removed.

    Documents without a span keep their text as it is.
    """
    found = _with_disclosures(_with_identifiers(docs, doc_id, text), limits)
    clean = _masked(F.col("text"), _labelled((*KINDS, TERM)))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts per kind and a digest of the identifiers."""
    found = find_disclosures(spark.read.parquet(table_path(root, "documents")))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_written(_labelled(KINDS)), 256).alias("base_sha256"),
        _written(_labelled((*KINDS, TERM))).alias("spans"), F.size(TERM).cast("long").alias(f"n_{TERM}"))
