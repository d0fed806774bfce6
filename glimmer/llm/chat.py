"""Chat turns as training examples with one trainable reply each.

Every assistant turn becomes an example: all turns before it are context, and only
its text is trained on. Turns after the last reply form an example without a reply,
so that the examples hold the whole conversation.

A turn is written as ``<turn>role<text>text</turn>``. In roles and texts ``&`` and
``<`` are written as ``&amp;`` and ``&lt;``, so a mark inside them is plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def chat_examples(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length): one row per reply, and one for turns after the last.

    The loss covers ``loss_length`` characters of ``text`` from the 0-based
    ``loss_start``. Turns go by turn number; null numbers come first and ties by role
    and text. Null roles and texts are empty. Rows with a null conversation id form one
    conversation.
    """
    own = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                   F.coalesce(text_column, F.lit("")).alias("text"))
    conversations = (turns.groupBy(F.col(conversation_column).alias("conv_id"))
                     .agg(F.array_sort(F.collect_list(own)).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(F.lit("<turn>"), escaped(t["role"]), F.lit("<text>"),
                                                      escaped(t["text"]), F.lit("</turn>")))
    laid_out = conversations.select("conv_id", "turns", written.alias("written"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    each = laid_out.select("conv_id", "turns", "written", F.posexplode(replies).alias("example", "upto"))
    last = F.element_at("turns", F.col("upto"))
    is_reply = last["role"] == "assistant"
    text = F.array_join(F.slice("written", F.lit(1), F.col("upto")), "")
    length = F.when(is_reply, F.length(escaped(last["text"]))).otherwise(0)
    return (each.select("conv_id", "example", text.alias("text"), length.alias("loss_length"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.length(F.lit("</turn>")) - F.col("loss_length")).alias("loss_start"),
                    "loss_length"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of an example."""
    parts = F.filter(F.split(text, "<turn>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(part, "<text>", 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(part, "<text>", -1), "</turn>", 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, what is trained on, and characters written."""
    loss = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    whole = (examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses")))
    turns = F.transform(read_turns(F.col("longest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.col("losses.loss"), "")
    return whole.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                        "formatted_chars")
