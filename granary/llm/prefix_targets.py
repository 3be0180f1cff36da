"""Chat formatting by prefix-target expansion.

Every assistant turn of a conversation becomes a training example of its own:
all turns before it are context, and only that reply carries loss.  The code
uses built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.documents import hex_digest

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Control strings of common chat templates, split after their first bracket,
#: with any backslashes that an earlier escape has put there.
_CONTROL = r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\|\w+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one backslash into every control string, so none is left in a text."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def expand_prefix_targets(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per reply, from rows of (conv_id, turn, role, text).

    Returns conv_id, target (position of the last turn in the example, from
    1), text, and loss_start and loss_end (code points of the reply inside
    text, end exclusive).  A conversation that ends in another role gives one
    more example without loss, so that no turn is lost.

    Turns are ordered by (turn, role, text), nulls first; repeated rows all
    stay.  Null roles and texts count as empty.  Rows without conv_id form one
    conversation.  An empty table gives no rows; other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    conversations = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(BODY), escape(t["text"]), F.lit(END)))
    is_target = F.transform("turns", lambda t: t["role"] == target_role)
    targets = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: F.get("is_target", i - 1) | (i == F.size("turns")))
    examples = (conversations
                .withColumn("rendered", rendered)
                .withColumn("is_target", is_target)
                .withColumn("target", F.explode(targets))
                .select("conv_id", "target",
                        F.array_join(F.slice("rendered", F.lit(1), F.col("target")), "").alias("text"),
                        F.get("is_target", F.col("target") - 1).alias("has_loss"),
                        F.length(escape(F.get("turns", F.col("target") - 1)["text"])).alias("reply_chars")))
    end = F.length("text") - len(END)
    return examples.select("conv_id", "target", "text",
                           F.when(F.col("has_loss"), end - F.col("reply_chars")).otherwise(end).alias("loss_start"),
                           end.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of every conversation, recovered from its formatted examples.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped),
    formatted_chars (of all examples together).
    """
    reply = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("text"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("target", reply.alias("reply")))),
                                 lambda x: x["reply"]), "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    parts = F.split("text", END.replace("|", r"\|"), -1)
    turn = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.concat(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), BODY, 1)), F.lit("\n"),
        unescape(F.substring_index(p, BODY, -1)), F.lit("\n")))
    return whole.withColumn("turns", turn).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hex_digest(F.array_join("turns", "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        hex_digest(F.col("loss")).alias("loss_sha256"),
        "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and return what can be read back from them."""
    return read_back(expand_prefix_targets(turns))
