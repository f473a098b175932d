"""Chat markup for fine-tuning, with a loss mask, in Spark expressions only.

Turns of a conversation are sorted, adjacent turns of one role share a block,
and all is concatenated::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

The markup is lossless. A text's own ``<|`` becomes ``<\\|`` (one backslash more
if there are some already), so that no text can end a turn or start another.

Null roles and texts count as empty. Turns with equal numbers follow each other
by role, then text; null turn numbers come first. Rows with a null conversation
form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_name(role: Column) -> Column:
    """The role on one line, so that the first line break ends it."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_of(name: Column) -> Column:
    return unescape(F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, the ``formatted`` text and its ``segments``.

    The segments' texts joined are the formatted text; ``trained`` marks those
    that the loss covers, the texts of ``trained_role``.
    """
    rows = turns.select(
        F.col(conversation).alias("_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        same_before = (i > 0) & (F.get("turns", F.greatest(i - 1, F.lit(0)))["role"] == t["role"])
        same_after = F.coalesce(F.get("turns", i + 1)["role"] == t["role"], F.lit(False))
        lead = F.when(same_before, SEPARATOR).otherwise(F.concat(F.lit(START), _role_name(t["role"]), F.lit("\n")))
        tail = F.when(same_after, "").otherwise(END)
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("trained")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")),
                       F.struct(tail.alias("text"), F.lit(False).alias("trained")))

    merged = chats.select("_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return merged.select(F.col("_id").alias(conversation),
                         F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation, as they were before."""
    def block(b: Column) -> Column:
        name = F.substring_index(b, "\n", 1)
        texts = F.split(F.substr(b, F.length(name) + 2), r"<\|im_sep\|>")
        role = _role_of(F.substr(name, F.lit(len(START) + 1)))
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, block))


def trained_texts(segments: Column) -> Column:
    """The original texts that the loss covers, in order."""
    return F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"]))


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back from the markup."""
    read = chats.select(conversation, "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(trained_texts(F.col("segments")), "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
