r"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context, and its reply alone is trained on.  A turn is written as

    <|role|>\ntext<|end|>\n

Whatever could be taken for a control string inside a role or text (``<|``, ``|>``, and
``<s>``, ``</s>``, ``[INST]``, ``[/INST]`` of other templates) gets a backslash
after its first character, and a backslash gets a second one, so ``parsed_turns``
gives back the exact texts.

All of it is DataFrame and SQL functions.  A conversation is one row from start
to end, as its last example holds all of it in any case; examples are made one
after the other from that row.

Defined cases: a null text or role is empty; turns follow their number, null
first, equal numbers by role and text.  What comes after the last reply, or a
conversation without one, gets an example with nothing to train on, so that the
examples hold every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
_CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(\\?)", "$1")


def examples(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One example per row: conversation, reply (its number from 1), formatted, loss_start and loss_length.

    The loss span counts characters of ``formatted`` from 0 and holds the escaped
    reply; its length is null where there is nothing to train on.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    name = F.coalesce(F.col(role), F.lit(""))
    written = F.concat(F.lit("<|"), escaped(name), F.lit("|>\n"), escaped(content))
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            name.alias("role"),
            F.concat(written, F.lit(END)).alias("written"),
            F.length(escaped(content)).alias("length"),
        ).alias("turn"),
    )
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    whole = whole.withColumn("replies", replies)
    is_open = (F.size("replies") == 0) | (F.element_at("turns", -1)["role"] != "assistant")
    ends = F.concat("replies", F.when(is_open, F.array(F.size("turns"))).otherwise(F.array().cast("array<int>")))
    each = whole.select("conversation", "turns", F.posexplode(ends).alias("before", "last"))
    formatted = F.array_join(F.transform(F.slice("turns", 1, F.col("last")), lambda t: t["written"]), "")
    length = F.when(F.element_at("turns", F.col("last"))["role"] == "assistant", F.element_at("turns", F.col("last"))["length"])
    each = each.select("conversation", (F.col("before") + 1).alias("reply"), formatted.alias("formatted"), length.alias("loss_length"))
    start = F.length("formatted") - len(END) - F.col("loss_length")
    return each.select("conversation", "reply", "formatted", start.alias("loss_start"), "loss_length")


def loss_text(formatted: Column, start: Column, length: Column) -> Column:
    """The text under the loss mask, as it was before escaping; null if there is none."""
    return unescaped(F.substring(formatted, start + 1, length))


def parsed_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|end\|>\n", -1), 1, F.size(F.split(formatted, r"<\|end\|>\n", -1)) - 1)
    head = r"(?s)^<\|(.*?)\|>\n(.*)$"
    return F.transform(
        parts,
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, head, 1)).alias("role"), unescaped(F.regexp_extract(t, head, 2)).alias("text")
        ),
    )
