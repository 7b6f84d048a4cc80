"""Render conversations as training text that a deterministic parser reads back unchanged.

Grammar: a conversation is ``<turn>`` role ``<text>`` text ``</turn>``, repeated.
A control string inside a role or text gets a backslash after its ``<``, and one
that already has backslashes there gets one more, so that reading is exact.
Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_LEARNED_ROLE = "assistant"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*+)(turn>|text>|/turn>)", r"<\\$1$2")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*+)(turn>|text>|/turn>)", "<$1$2")


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``.

    Text outside of turns, or a turn that isn't complete, gives null."""
    blocks = F.split(rendered, END, -1)
    turns = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def parts(turn: Column) -> Column:
        return F.split(turn, f"{TURN}|{TEXT}", -1)

    complete = F.forall(turns, lambda t: (F.size(parts(t)) == 3) & t.startswith(TURN)
                        & ~F.substring_index(t, TEXT, 1).eqNullSafe(t))
    read = F.transform(turns, lambda t: F.struct(unescape(F.get(parts(t), F.lit(1))).alias("role"),
                                                 unescape(F.get(parts(t), F.lit(2))).alias("text")))
    return F.when(rendered.endswith(END) & complete, read)


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def render_turns(turns: DataFrame) -> DataFrame:
    """Render each turn plainly and, where it doesn't parse back to its role and text, escaped.

    Gives ``shown_role`` and ``shown_text``; null roles and texts count as empty.  A turn
    that neither form gives back would fail the job."""
    source = (turns.withColumn("role", F.coalesce("role", F.lit("")))
              .withColumn("text", F.coalesce("text", F.lit(""))))
    role, text = F.col("role"), F.col("text")

    def same(shown_role: Column, shown_text: Column) -> Column:
        recovered = parse(_rendered(shown_role, shown_text))
        return F.coalesce((F.size(recovered) == 1) & (F.get(recovered, F.lit(0))["role"] == role)
                          & (F.get(recovered, F.lit(0))["text"] == text), F.lit(False))

    def pair(shown_role: Column, shown_text: Column) -> Column:
        return F.struct(shown_role.alias("shown_role"), shown_text.alias("shown_text"))

    # Only text with a control string, whole or already marked, can be read differently.
    suspect = F.concat(role, F.lit(" "), text).rlike(r"<\\*+(turn>|text>|/turn>)")
    shown = (F.when(~suspect, pair(role, text))
             .when(same(role, text), pair(role, text))
             .when(same(escape(role), escape(text)), pair(escape(role), escape(text)))
             .otherwise(F.raise_error(F.lit("a turn can't be rendered so that it reads back"))))
    return source.withColumn("shown", shown).select("*", "shown.*").drop("shown")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``segments`` in order, each with ``text`` and ``in_loss``.

    The segments' texts, joined, are the training text; ``in_loss`` marks what the model
    learns to write, which is every assistant text.  Rows go by ``turn``, null first, equal
    turns by role and text; repeated rows are repeated turns.  One conversation is one
    record, so its text has to fit into a task.  Other columns are not carried along."""
    turns = render_turns(conversations.select("conv_id", "turn", "role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "shown_role", "shown_text")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), t["shown_role"], F.lit(TEXT)).alias("text"),
                 F.lit(False).alias("in_loss")),
        F.struct(t["shown_text"].alias("text"), (t["role"] == _LEARNED_ROLE).alias("in_loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", segments.alias("segments"))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, as counts and digests to compare with their source."""
    def joined(parts: Column) -> Column:
        return F.array_join(parts, "")

    read = (formatted.withColumn("formatted", joined(F.col("segments.text")))
            .withColumn("loss", joined(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                                   lambda s: unescape(s["text"]))))
            .withColumn("turns", parse(F.col("formatted"))))
    lines = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
