"""Chat conversations as training examples: one for every assistant turn, with all turns before it as context.

Each turn is written as `<|im_start|>role`, a line break, the text, `<|im_end|>` and a line break. Only
the text of an example's last turn is trained on. Control strings inside a text get a backslash after
their first character, one more than they had, so that no text can open or close a turn and every text
can be read back unchanged. Everything here is a Spark expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that tokenizers and chat templates in common use treat as control marks.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "(?=" + "|".join(re.escape(mark[1:]) for mark in CONTROL) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST, "$1$2")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example, text, loss_start and loss_length for every assistant turn of `conversations` (conv_id, turn, role, text).

    `example` is the number of turns in the text. The trained part is given in code points, escapes
    included, from 0. A conversation that doesn't end with an assistant turn gets one more example, whole,
    with nothing to train on (loss columns null), so that no turn is lost; leave it out for training.
    Turns with equal numbers are ordered by role and text, turns without a number come first. A null role or text
    counts as empty, and repeated rows are repeated turns. Roles are URL-encoded. A conversation is put
    together in one task, since its last example holds all of it; its examples are made one at a time.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.concat(head, escape(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", turn.alias("text")))).text.alias("turns"))

    reply = START + "assistant\n"
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i).startswith(reply) | (i == F.size("turns")))
    examples = whole.select("conv_id", "turns", F.explode(ends).alias("example"))
    last = F.element_at("turns", F.col("example"))
    length = F.when(last.startswith(reply), F.length(last) - len(reply + END + "\n"))
    examples = examples.select("conv_id", "example", F.array_join(F.slice("turns", 1, F.col("example")), "").alias("text"), length.alias("loss_length"))
    return examples.select("conv_id", "example", "text", (F.length("text") - len(END + "\n") - F.col("loss_length")).alias("loss_start"), "loss_length")


def read_examples(examples: DataFrame) -> DataFrame:
    """conv_id, turns (role, text), replies (the trained texts in order) and formatted_chars, read from the texts of `chat_examples`."""
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    found = examples.select("conv_id", "example", "text", trained.alias("reply")).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).reply.alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )

    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        text = F.substring(marked, F.length(role) + 2, F.length(marked) - F.length(role) - len("\n" + END + "\n"))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    marked = F.split("text", re.escape(START))
    return found.select("conv_id", F.transform(F.slice(marked, 2, F.size(marked)), turn).alias("turns"), "replies", "formatted_chars")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Counts and hashes of what the examples of each conversation hold, for comparison with the source.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after both), loss_chars and
    loss_sha256 (all trained texts, nothing between), formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.array_join("replies", "")
    return read_examples(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
