"""Training examples from chat transcripts by prefix-target expansion.

Every assistant turn becomes an example of its own: the turns before it are
context, and only the reply is trained on.  Turns are set between role marks,
and marks that occur inside a text are escaped, so that a text can't open or
close a turn and the transcript can be read back exactly.

A conversation of n turns has up to n examples that begin with the same text.
The formatted conversation is therefore kept once, and an example says how far
into it the example reaches and where its reply lies; ``example_texts`` cuts
the examples out where they are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|says|>", "<|done|>"
# Every `<` of a text is followed by a backslash, so no mark can appear in it.
_ESCAPED, _PLAIN = "<\\", "<"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark (null: empty)."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(_PLAIN), F.lit(_ESCAPED))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit(_ESCAPED), F.lit(_PLAIN))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, examples) for every conversation.

    ``turns`` holds (conv_id, turn, role, text).  Turns are ordered by ``turn``
    (null first), then role and text; repeated rows stay, and a null role or
    text is written as empty.  ``examples`` has one entry per assistant turn, in
    order: the example is the first ``length`` characters of ``formatted``, and
    its only trainable part begins after ``reply_start`` characters and has
    ``reply_length``.  A conversation without a reply has no example.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE))
    marked = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(CLOSE))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.select(
        "conv_id",
        F.sum(F.length(piece).cast("long")).over(so_far).alias("length"),
        piece.alias("piece"),
        F.length("body").alias("reply_length"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("trained"),
    )
    reply_start = F.col("length") - F.length(F.lit(CLOSE)) - F.col("reply_length")
    example = F.when(F.col("trained"), F.struct("length", reply_start.alias("reply_start"), "reply_length"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("length", "piece"))), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(example)).alias("examples"),
    )


def example_texts(formatted: DataFrame) -> DataFrame:
    """One row per example of ``format_conversations``: (conv_id, example,
    text, reply_start, reply_length), examples counted from 0."""
    return formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "at")).select(
        "conv_id",
        "example",
        F.substring("formatted", F.lit(1), F.col("at.length").cast("int")).alias("text"),
        "at.reply_start",
        "at.reply_length",
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations and their examples hold, read back from
    them: (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars).

    ``turns_sha256`` covers role and text of every turn, a line feed after
    each; ``loss_chars`` and ``loss_sha256`` cover the trainable parts of all
    examples in order, with nothing between.
    """
    formatted = stored(format_conversations(turns), "conversations")
    reply = unescape(F.substring(F.col("text"), (F.col("reply_start") + 1).cast("int"), F.col("reply_length")))
    replies = F.array_sort(F.collect_list(F.struct("example", reply.alias("reply"))))
    losses = example_texts(formatted).groupBy(F.col("conv_id").alias("_conv_id")).agg(F.array_join(F.transform(replies, lambda r: r["reply"]), "").alias("loss"))
    pieces = F.split("formatted", CLOSE.replace("|", r"\|"))
    read = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(F.substring(p, len(OPEN) + 1, 2**31 - 1), MIDDLE.replace("|", r"\|"))
    )
    texts = formatted.join(losses, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.transform(read, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))).alias("turns"),
        F.coalesce("loss", F.lit("")).alias("loss"),
    )
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
