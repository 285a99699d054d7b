"""Chat formatting from a declarative template.

A template says how each role's turn opens and closes and whether its text
is trained on, and which role may follow which.  A state machine over the
roles checks the order; the conversation becomes segments of text, each with
its loss flag, whose concatenation is the formatted text.  Control strings
inside texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnStyle:
    """What stands around a role's text, and whether loss applies to it."""

    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``roles`` have their own style.  A turn of any other role is written
    with ``other``, its name before ``name_end``.  ``follows`` gives the roles
    that may come after each role; ``""`` stands for the beginning."""

    roles: dict[str, TurnStyle]
    follows: dict[str, tuple[str, ...]]
    other: TurnStyle = field(default=TurnStyle("<|turn|>", "<|end|>"))
    name_end: str = "<|text|>"

    def control_strings(self) -> list[str]:
        """Every string that marks a turn, longest first."""
        styles = [*self.roles.values(), self.other]
        marks = {m.strip() for s in styles for m in (s.open, s.close)} | {self.name_end}
        return sorted(marks, key=lambda m: (-len(m), m))


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": TurnStyle("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": TurnStyle("[INST] ", " [/INST]"),
        "assistant": TurnStyle("<s>", "</s>", loss=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break up control strings with a backslash after their first character;
    a backslash of the text itself becomes ``\\-``."""
    marks = "|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in template.control_strings())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\-")), marks, r"\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.regexp_replace(text, r"\\(?!-)", ""), F.lit("\\-"), F.lit("\\"))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Opening, text and closing of one turn, with loss flags."""

    def of(style: TurnStyle, opening: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        return F.array(
            part(opening, False), part(escape(turn["text"], template), style.loss), part(F.lit(style.close), False)
        )

    name = F.concat(F.lit(template.other.open), escape(turn["role"], template), F.lit(template.name_end))
    out = of(template.other, name)
    for role, style in template.roles.items():
        out = F.when(turn["role"] == role, of(style, F.lit(style.open))).otherwise(out)
    return out


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """``conv_id, segments, valid_order`` for every conversation.

    Takes rows of ``conv_id, turn, role, text``, ordered by turn (a null one
    first), then role and text; repeated rows are repeated turns.  Null roles
    and texts count as empty.  ``segments`` is an array of ``text, loss``;
    ``valid_order`` tells whether the template allows the order of roles.
    Conversations in another order are formatted all the same.
    """
    empty = lambda c: F.coalesce(c, F.lit(""))
    chats = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", empty(F.col("role")).alias("role"), empty(F.col("text")).alias("text"))))
        .alias("turns")
    )
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after))
    move = lambda state, turn: F.when(
        F.array_contains(allowed, F.concat(state, F.lit(">"), turn["role"])), turn["role"]
    ).otherwise(F.lit("out of order"))
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        (F.aggregate("turns", F.lit(""), move) != "out of order").alias("valid_order"),
    )


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The array of ``role, text`` that a formatted conversation holds."""
    styles = [*template.roles.values(), template.other]
    pattern = "|".join(f"{re.escape(s.open)}.*?{re.escape(s.close)}" for s in styles)
    turns = F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0))

    def inner(turn: Column, style: TurnStyle) -> Column:
        return F.substring(turn, F.lit(len(style.open) + 1), F.length(turn) - len(style.open) - len(style.close))

    def read(turn: Column) -> Column:
        body, end = inner(turn, template.other), F.lit(template.name_end)
        named = lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
        out = named(
            F.substring_index(body, template.name_end, 1),
            F.substring(body, F.instr(body, end) + len(template.name_end), F.length(body)),
        )
        for role, style in template.roles.items():
            out = F.when(F.startswith(turn, F.lit(style.open)), named(F.lit(role), inner(turn, style))).otherwise(out)
        return out

    return F.transform(turns, read)


def chat_digests(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Per conversation, digests of its turns and of its text under loss, both
    read back from the formatted text and its segments."""
    chats = format_chats(turns, template).select(
        "conv_id", "valid_order", F.array_join(F.col("segments.text"), "").alias("formatted"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("loss"),
    )
    chats = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order",
    )
