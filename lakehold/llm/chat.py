"""Rebuild conversations from an event log and render them for training.

Chat services log events, not messages: a message opens, its text streams in pieces, a user edits it,
an answer is generated anew.  The log is folded message by message, each message from its last
reset on, and only final messages are gathered into conversations.

A turn is rendered as

    ### role:
    text
    </turn>

A text that contains such a control string gets one backslash before it (and before the backslashes that
already stand there), so a text can neither close its turn nor open another, and dropping one
backslash restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events that begin a message's text anew; "delta" appends to it.
RESETS = ("message", "edit", "regenerate")

_CONTROL = r"(\\*(?:</turn>|### ))"
_END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (conversation, message, role, text) of a log with columns conversation, message, seq,
    event, role and text.

    `message` orders a conversation's messages; `seq` orders a message's events (ties: by event and
    text).  A message's role is that of its first event with one.  A null text counts as empty, as does
    a null role.
    """
    event = F.struct("seq", F.col("event").eqNullSafe("delta").alias("appends"), F.coalesce("text", F.lit("")).alias("text"))
    role = F.struct(F.col("role").isNull().alias("none"), "seq", F.coalesce("role", F.lit("")).alias("role"))
    folded = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"), F.min(role)["role"].alias("role"))
    since_reset = folded.withColumn("n", F.expr("array_position(transform(reverse(events), e -> e.appends), false)"))
    last = F.expr("slice(events, CAST(if(n = 0, 1, size(events) - n + 1) AS int), size(events))")
    return since_reset.select("conversation", "message", "role",
                              F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: `formatted` text and its `loss_mask`.

    The mask holds (start, length) in bytes of the UTF-8 text, one span for each text of
    `learned_role`, in order.  Byte spans are cut out in constant time, however long the conversation.
    """
    name = F.replace(F.replace("role", F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    parts = messages.select("conversation", "message", "role", F.concat(F.lit("### "), name, F.lit(":\n")).alias("head"),
                            escaped(F.col("text")).alias("body"))
    before = Window.partitionBy("conversation").orderBy("message", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    turn_bytes = F.octet_length("head") + F.octet_length("body") + len(_END)
    placed = parts.withColumn("start", F.coalesce(F.sum(turn_bytes).over(before), F.lit(0)) + F.octet_length("head"))
    span = F.struct("start", F.octet_length("body").alias("length"))
    return placed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(_END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_mask"),
    ).select("conversation", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_mask")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    turns = F.split(formatted, _END)

    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        role = F.replace(F.replace(F.substring(head, F.lit(5), F.length(head) - 5), F.lit("\\n"), F.lit("\n")),
                         F.lit("\\s"), F.lit("\\"))
        return F.struct(role.alias("role"), unescaped(F.substring(t, F.length(head) + 2, F.length(t))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    whole = F.array(formatted.cast("binary"))
    cut = F.transform(whole, lambda raw: F.transform(
        loss_mask, lambda s: unescaped(F.substring(raw, s["start"].cast("int") + 1, s["length"]).cast("string"))))
    return cut[0]
