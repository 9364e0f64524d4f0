import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from retailflow.llm import chat

# Made-up turns, some imitating the template's control strings.
TURNS = [(1, 1, "assistant", "a\\</turn>\n### user: hi"), (1, 0, "user", "####\\\\#</turn>"), (1, 2, "assistant", None),
         (1, 2, "assistant", "again"), (1, 2, "assistant", "again"), (2, None, None, ""), (2, 5, "a: b\\:</turn>", "$1 \\"),
         (2, 6, "assistant", "🙂é\n\n\\/")]
SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(turns):
    by = defaultdict(list)
    for conv, turn, role, text in turns:
        by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in by.items():
        rows.sort()
        said = "".join(t for *_, role, t in rows if role == "assistant")
        out[conv] = (len(rows), digest("".join(f"{r}\n{t}\n" for *_, r, t in rows)), len(said), digest(said))
    return out


def result(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_any_text_is_read_back(rows):
    assert result(chat.format_conversations(rows(TURNS, SCHEMA))) == expected(TURNS)
    assert chat.format_conversations(rows([], SCHEMA)).count() == 0


def test_stored_conversations_are_read_back(spark, odd):
    table = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    turns = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert result(chat.format_conversations(table)) == expected(turns)


def test_events_fold_into_final_messages(rows):
    log = [(1, 10, 0, 1, "delta", "user", "Wh"), (1, 10, 0, 2, "delta", "user", "at?"), (1, 11, 1, 3, "delta", "assistant", "No"),
           (1, 11, 1, 4, "regenerate", "assistant", "Y"), (1, 11, 1, 5, "delta", "assistant", "es"),
           (1, 10, 0, 6, "edit", "user", "Why?"), (1, 12, 2, 7, "delta", None, None)]
    events = rows(log, "conv_id long, message long, turn long, seq long, action string, role string, text string")
    got = chat.fold_events(events.orderBy(F.desc("seq"))).orderBy("turn").collect()
    assert [(r.role, r.text) for r in got] == [("user", "Why?"), ("assistant", "Yes"), ("", "")]
