"""Format conversations as training examples, one for each reply of the assistant.

An example holds every turn up to a reply, and only that reply counts for the loss.
Turns after the last reply, or a conversation without any reply, form an example
without a trainable part, so no turn is lost.  Control strings inside texts are escaped
by a backslash after their first character; reading an example takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this template or other common ones give a meaning to, without their
# first character: none of them may come from the text of a turn.
_MEANING = r"\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant)\|>|/?s>|/?INST\]|/?<SYS>>"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_MEANING})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_MEANING})", "$1$2")


def expand_replies(conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One example for each assistant turn, with all turns before it as context.

    Returns ``conv_id``, ``last_turn`` (the number of turns in the example), ``formatted``,
    and ``reply_start`` and ``reply_end``, the code points of ``formatted`` that count for
    the loss; both are null in an example without a reply.  Turns are taken in order of
    ``turn``, nulls first, and of role and text where it repeats; null roles and texts
    are empty ones.  Other columns are left out.
    """
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    parts = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"))).alias("parts"))
    wanted = F.filter(F.sequence(F.lit(1), F.size("parts")),
                      lambda at: F.element_at("parts", at)["reply"] | (at == F.size("parts")))
    examples = parts.select("conv_id", "parts", F.explode(wanted).alias("last_turn"))
    context = F.array_join(F.transform(
        F.slice("parts", F.lit(1), F.col("last_turn") - 1),
        lambda part: F.concat(part["head"], part["body"], F.lit(END))), "")
    last = F.element_at("parts", F.col("last_turn"))
    return (examples
            .select("conv_id", "last_turn", last["reply"].alias("reply"), last["body"].alias("body"),
                    F.concat(context, last["head"]).alias("before"))
            .select("conv_id", "last_turn",
                    F.concat("before", "body", F.lit(END)).alias("formatted"),
                    F.when(F.col("reply"), F.length("before")).alias("reply_start"),
                    F.when(F.col("reply"), F.length("before") + F.length("body")).alias("reply_end")))


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    parts = F.split(formatted, rf"\Q{END}\E", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substr(part, F.length(F.substring_index(part, TEXT, 1)) + len(TEXT) + 1)).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: digests of all turns and of all text
    that counts for the loss, to compare an export with its source."""
    reply = unescape(F.substr("formatted", F.col("reply_start") + 1, F.col("reply_end") - F.col("reply_start")))
    found = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "last_turn").alias("whole"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.when(F.col("reply_start").isNotNull(), F.struct("last_turn", reply.alias("text"))))),
            lambda part: part["text"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = found.withColumn("turns", read_turns(F.col("whole")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what the examples hold."""
    return digest_examples(expand_replies(conversations))
