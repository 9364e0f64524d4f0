"""Chat logs folded into final messages and written in a training format.

A log holds events of messages: ``delta`` adds text to its message, ``edit``
replaces what the message said so far, ``regenerate`` discards it and starts the
answer anew.  Events are folded per message in their order, messages are put in
order per conversation, and each is written as

    ### role: text</turn>

Control strings inside roles and texts are broken up by a backslash, and every
backslash is doubled, so any text can be read back exactly.  The result keeps
the segments of the written text with a flag for those a model is trained on
(the texts of the assistant).

Defined results for odd input: null roles and texts count as empty; an unknown
action counts as ``delta``; repeated rows and repeated turn numbers are separate
messages, in order of turn, role and text; null turns come first.  A
conversation is one value of the result, so it must fit into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, CLOSE = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives it back."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.replace(F.regexp_replace(doubled, "(?<=#)#", r"\\#"), F.lit("</turn>"), F.lit(r"<\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def message_events(rows: DataFrame) -> DataFrame:
    """Stored messages (conv_id, turn, role, text) as a log with one event per message."""
    return rows.select("conv_id", "turn", "role", "text", F.lit("delta").alias("action"),
                       F.monotonically_increasing_id().alias("message"), F.lit(0).alias("seq"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log with message, seq and action."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    event = F.struct("seq", (F.col("action") == "edit").alias("edit"), (F.col("action") == "regenerate").alias("anew"),
                     blank("text").alias("text"))
    log = F.array_sort(F.collect_list(event))

    def step(said: Column, e: Column) -> Column:
        return F.when(e["edit"] | e["anew"], F.array(e["text"])).otherwise(F.concat(said, F.array(e["text"])))

    folded = events.groupBy("conv_id", "message").agg(
        F.min("turn").alias("turn"), F.min_by(blank("role"), "seq").alias("role"), log.alias("log"))
    return folded.select("conv_id", "turn", "role", F.array_join(
        F.aggregate("log", F.array().cast("array<string>"), step), "").alias("text"))


def write_chats(messages: DataFrame) -> DataFrame:
    """(conv_id, segments): the written conversation in pieces (text, trained)."""
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def written(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit(":"), F.lit(r"\:"))
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(piece(F.concat(F.lit(OPEN), role, F.lit(": ")), F.lit(False)),
                       piece(escape(t["text"]), t["role"] == TRAINED_ROLE), piece(F.lit(CLOSE), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"))


def whole_text(segments: str) -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a written conversation."""
    parts = F.split(text, CLOSE)
    header = rf"(?s)^{OPEN}((?:[^:\\]|\\.)*+): (.*)$"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, header, 1)).alias("role"), unescape(F.regexp_extract(p, header, 2)).alias("text")))


def read_trained(segments: str) -> Column:
    """All text a model is trained on, without escapes."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: s["text"]), ""))


def summarise(chats: DataFrame) -> DataFrame:
    """Counts and digests of written conversations, all read back from what was written."""
    read = chats.select("conv_id", whole_text("segments").alias("whole"), read_trained("segments").alias("trained"))
    read = read.withColumn("turns", read_turns(F.col("whole")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Stored messages written in the training format, one row per conversation, as counts and digests."""
    return summarise(write_chats(fold_events(message_events(rows))))
