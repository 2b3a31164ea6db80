"""Conversations as training text, with marks for turns and a flag for what is learnt.

A template says how turns are marked and which roles are learnt. A small state machine walks over the
roles and notes the first turn that is out of order; the conversation is formatted all the same. The
result is a list of segments, each with its loss flag; their texts in a row are the formatted text.

A text may itself hold the template's marks. An escape character put into them keeps them apart from
real marks, and reading takes it out again, so every conversation can be read back exactly.

A null text or role counts as empty, and a turn without a number comes first. Turns that share a number are ordered by role and text, and
repeated rows stay. The turns of one conversation are gathered in one row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """Marks around the turns of each role; a role without marks of its own is named in `other`.

    `follows` holds the roles that may come after each role, and after "" at the start.
    """

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        marks = self.marks
        for mark in marks:
            if ESCAPE in mark or len(mark) < 2 or any(other.startswith(mark[i:]) for other in marks for i in range(1, len(mark))):
                raise ValueError(f"{mark!r} could run into another mark")

    @property
    def marks(self) -> list[str]:
        return sorted({mark for pair in self.turns.values() for mark in pair} | set(self.other), key=len, reverse=True)

    @cached_property
    def _escapes(self) -> re.Pattern:
        return re.compile(f"{re.escape(ESCAPE)}|(?=(?:{'|'.join(map(re.escape, self.marks))})).", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._escapes.sub(lambda found: found[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return re.sub(f"(.){re.escape(ESCAPE)}", lambda found: found[1], text, flags=re.DOTALL)

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        out = []
        for role, text in turns:
            if role in self.turns:
                begin, end = self.turns[role]
            else:
                begin, end = self.other[0] + self.escape(role) + self.other[1], self.other[2]
            out += [(begin, False), (self.escape(text), role in self.learnt), (end, False)]
        return out

    def fault(self, roles: list[str]) -> str | None:
        """The first turn out of order, or a missing answer at the end."""
        state = ""
        for i, role in enumerate(roles):
            if role not in self.follows.get(state, ()):
                return f"turn {i}: {role or 'no role'} after {state or 'the start'}"
            state = role
        return None if state in self.learnt else "no answer at the end"

    def read(self, text: str) -> list[tuple[str, str]]:
        """The turns of a formatted text."""
        turns, at = [], 0
        by_mark = {begin: (role, end) for role, (begin, end) in self.turns.items()}
        while at < len(text):
            begin = next((mark for mark in by_mark if text.startswith(mark, at)), None)
            if begin:
                role, end = by_mark[begin]
                at += len(begin)
            else:
                at += len(self.other[0])
                stop = text.index(self.other[1], at)
                role, end, at = self.unescape(text[at:stop]), self.other[2], stop + len(self.other[1])
            stop = text.index(end, at)
            turns.append((role, self.unescape(text[at:stop])))
            at = stop + len(end)
        return turns


def formatted(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conv_id: `segments` and `fault`, from rows (conv_id, turn, role, text)."""

    @F.arrow_udf(f"segments {SEGMENTS}, fault string")
    def write(column: pa.Array) -> pa.Array:
        found = [[(x["role"], x["text"]) for x in rows] for rows in column.to_pylist()]
        made = [{"segments": [{"text": text, "loss": loss} for text, loss in template.segments(x)], "fault": template.fault([role for role, _ in x])} for x in found]
        return pa.array(made, pa.struct([("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("fault", pa.string())]))

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return gathered.select("conv_id", write("rows").alias("made")).select("conv_id", "made.segments", "made.fault")


def read_back(segments: Column, template: Template = Template()) -> Column:
    """Turns and learnt text of formatted conversations: struct(turns, learnt)."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, learnt string")
    def read(column: pa.Array) -> pa.Array:
        made = []
        for found in column.to_pylist():
            turns = template.read("".join(x["text"] for x in found))
            made.append({"turns": [{"role": role, "text": text} for role, text in turns], "learnt": "".join(template.unescape(x["text"]) for x in found if x["loss"])})
        return pa.array(made, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learnt", pa.string())]))

    return read(segments)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what came out by counts and digests."""
    back = formatted(turns).withColumn("back", read_back(F.col("segments")))
    lines = F.transform("back.turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    text = F.aggregate("segments", F.lit(0), lambda n, segment: n + F.char_length(segment["text"]))
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("back.learnt").cast("long").alias("loss_chars"),
        F.sha2("back.learnt", 256).alias("loss_sha256"),
        text.cast("long").alias("formatted_chars"),
        "fault",
    )
