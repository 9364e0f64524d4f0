"""Field extraction from JSON order events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_FIELDS = ("event_id", "order_id", "event_type", "event_timestamp", "event_status")

# The top-level keys read from each event document, all as text.  ``from_json``
# reads only these keys and matches them exactly (case matters).  It writes a
# number as decimal text of its value: 7 as 7, 1.50 as 1.5, 1e3 as 1000.0.
_EVENT_JSON_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)

# YYYY-MM-DD, then T or a space, then HH:MM:SS with an optional fraction, then
# an optional Z or +HH:MM / -HH:MM offset that is ignored.
EVENT_TS_SHAPE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
                  r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def event_document(raw) -> Column:
    """Struct of the five event fields as text; NULL unless the text is exactly one valid JSON object.

    A parser stops after the first document and would accept anything behind it.
    The text is therefore read as the first of two elements of an array, and
    counts only if the mark that follows it is found in its place.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    pair = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"_end":true}]')),
                       f"array<struct<{_EVENT_JSON_SCHEMA.replace(' string', ':string')}, _end:boolean>>",
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(pair) == 2) & F.get(pair, F.lit(1))["_end"], F.get(pair, F.lit(0)))


def event_timestamp(text) -> Column:
    """Timestamp without zone at microsecond precision; the written clock time is kept."""
    text = F.col(text) if isinstance(text, str) else text
    local = F.regexp_extract(text, EVENT_TS_SHAPE, 1)
    return F.when(text.rlike(EVENT_TS_SHAPE), local.try_cast("timestamp_ntz"))


def event_key(raw) -> Column:
    """The event_id of a JSON event document, NULL when absent or invalid."""
    return event_document(raw).getField("event_id")
