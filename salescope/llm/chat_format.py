"""Chat formatting: conversations as training text with a loss flag on each segment.

A template states how turns are marked, which roles are learned and in which order
roles may follow each other. The order is a finite-state machine that each conversation
runs through turn by turn. Texts may hold the template's own control strings; these are
broken up by a backslash, which reading the formatted text back removes again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, learned roles, and the state that each role leads to."""

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings of other templates, which a tokenizer may know as well.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    steps: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of control strings."""
        controls = (self.begin, self.middle, self.end, *self.foreign)
        broken = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), broken, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``segments`` (text, loss) in order, and ``state``, where the role
    order ends or ``invalid`` if a turn is out of order; such conversations are formatted
    all the same. Turns go by number, NULL first, and equal numbers by role and text. A
    NULL role or text is empty. Repeated rows are turns of their own; rows with a NULL
    conv_id form one conversation.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column | str, loss: Column | bool = False) -> Column:
        return F.struct(
            (text if isinstance(text, Column) else F.lit(text)).alias("text"),
            (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"),
        )

    def segments(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.begin), template.escape(t["role"]), F.lit(template.middle))),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(template.end),
        )

    steps = F.create_map(*(F.lit(x) for (a, role), b in template.steps.items() for x in (f"{a} {role}", b)))
    state = F.aggregate(
        F.transform("turns", lambda t: t["role"]),
        F.lit(template.start),
        lambda at, role: F.coalesce(F.try_element_at(steps, F.concat(at, F.lit(" "), role)), F.lit(INVALID)),
    )
    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), state.alias("state"))


def read_back(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``formatted``, the ``turns`` (role, text) read from it, and ``learned`` text."""
    marks = f"{re.escape(template.middle)}|{re.escape(template.end)}"
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    blocks = F.split(F.col("formatted"), re.escape(template.begin))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))

    def turn(block: Column) -> Column:
        parts = F.split(block, marks)
        return F.struct(
            template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text")
        )

    return chats.withColumn("formatted", joined).withColumns(
        {
            "turns": F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turn),
            "learned": F.array_join(loss, ""),
        }
    )


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Lengths and SHA-256 digests of what each formatted conversation holds."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_chats(turns, template), template).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "state",
    )
