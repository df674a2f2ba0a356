"""Conversations as training examples, one for each assistant turn.

An example is the conversation from its first turn up to one assistant reply,
as one text; only that reply is trained on. All work is done by DataFrame
functions.

Template. A turn is written as::

    ### role
    text
    </turn>

with a line break after each line. Roles are URL-encoded. In texts, a
backslash is put before ``</turn>``, ``###`` and every backslash, so no text
can end a turn or open one, and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"


def escape(text: Column) -> Column:
    """Keep control strings in a text from being read as marks."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(out, F.lit("###"), F.lit("\\###")), F.lit("</turn>"), F.lit("\\</turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\|###|</turn>)", "$1")


def expand_replies(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, text, loss_start, loss_end): one example for each reply, its context in full.

    ``text`` holds the first ``n_turns`` turns; characters [loss_start,
    loss_end) are the trainable reply, still escaped. A conversation that goes
    on after its last reply, or has none, gives one more example with nothing
    to train on, so that no turn is lost. Null roles and texts are empty. Turns
    with equal numbers are ordered by role and text, null numbers come first,
    and repeated rows are turns of their own. Rows with a null conversation id
    form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(""))
    turns = conversations.select(
        F.col(f"`{conv_id}`").alias("conv_id"),
        F.struct(F.col(f"`{turn}`").alias("turn"), empty(role).alias("role"), empty(text).alias("text")).alias("t"),
    )
    head = lambda t: F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"))
    written = lambda t: F.struct(
        F.concat(head(t), escape(t["text"]), F.lit(CLOSE)).alias("text"), F.length(head(t)).alias("head"), (t["role"] == reply_role).alias("reply")
    )
    gathered = turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), written).alias("turns"))
    last = F.size("turns")
    wanted = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["reply"] | (i == last))
    examples = gathered.select("conv_id", "turns", F.explode(wanted).alias("n_turns"))
    own = F.element_at("turns", F.col("n_turns"))
    return (
        examples.select("conv_id", "n_turns", own.alias("own"), F.array_join(F.slice("turns", F.lit(1), F.col("n_turns"))["text"], "").alias("text"))
        .withColumn("begin", F.length("text") - F.length("own.text"))
        .select(
            "conv_id", "n_turns", "text",
            F.when(F.col("own.reply"), F.col("begin") + F.col("own.head")).alias("loss_start"),
            F.when(F.col("own.reply"), F.length("text") - len(CLOSE)).alias("loss_end"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    parts = F.split(text, CLOSE, -1)
    read = lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + F.lit(1))).alias("text"),
    )
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read the examples back: turns, trained text and size of every conversation."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("n_turns", loss.alias("loss")))))["loss"], "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_examples"),
    )
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    told = whole.withColumn("turns", read_turns(F.col("text")))
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars", "n_examples",
    )
