"""Formatting conversations as training text with a loss mask.

A template declares each role's mark, which roles may follow which, and whose
texts are trained on. A small state machine walks the turns, checks their order
and emits text segments with a loss flag. Marks that occur inside texts are
escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


@dataclass(frozen=True)
class ChatTemplate:
    """marks: what opens a role's turn; end: what closes it; other: opens a turn of any other role, whose name comes first.

    follows: the roles that may come after each role, "" standing for the start;
    trained: roles whose texts count for the loss.
    """

    marks: dict[str, str] = field(default_factory=lambda: {
        "system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    end: str = "</turn>\n"
    other: str = "### Role: "
    other_end: str = "</role> "
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)

    @cached_property
    def _controls(self) -> str:
        marks = sorted({*self.marks.values(), self.end.strip(), self.other, self.other_end.strip()}, key=len, reverse=True)
        return "|".join(map(re.escape, marks))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(rf"(\\*)({self._controls}|\Z)")

    @cached_property
    def _turn(self) -> re.Pattern:
        text = rf"((?:(?!\\*(?:{self._controls})).|\\(?:\\\\)*(?:{self._controls})|(?:\\\\)+)*?)"
        names = {mark: role for role, mark in self.marks.items()}
        opening = "|".join(map(re.escape, names))
        return re.compile(rf"(?:({opening})|{re.escape(self.other)}{text}{re.escape(self.other_end)}){text}{re.escape(self.end)}", re.S)

    def escape(self, text: str) -> str:
        """Put a backslash before each mark; backslashes right before a mark or the end are doubled."""
        return self._escaped.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._escaped.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)

    def segments(self, turns: list[tuple[str | None, str | None]]) -> tuple[list[tuple[str, bool]], str | None]:
        """Text segments with their loss flags, and the first turn that is out of order."""
        out, state, problem = [], "", None
        for k, (role, text) in enumerate(turns):
            role = role or ""
            if problem is None and role not in self.follows.get(state, ()):
                problem = f"turn {k}: {role or 'no role'} after {state or 'the start'}"
            out.append((self.marks.get(role) or self.other + self.escape(role) + self.other_end, False))
            out.append((self.escape(text or ""), role in self.trained))
            out.append((self.end, False))
            state = role or "no role"
        return out, problem

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts of a formatted conversation."""
        names, at, turns = {mark: role for role, mark in self.marks.items()}, 0, []
        while at < len(formatted):
            m = self._turn.match(formatted, at)
            if not m:
                raise ValueError(f"no turn at character {at}")
            turns.append((names[m[1]] if m[1] else self.unescape(m[2]), self.unescape(m[3])))
            at = m.end()
        return turns


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (character ranges trained on) and problem.

    `conversations` has conv_id, turn, role and text. Turns are taken in order,
    those without a number last, equal numbers by role and text; repeated rows
    are turns of their own. A null text or role is empty. Turns out of order are
    formatted all the same and named in `problem`.
    """
    template = template or ChatTemplate()
    kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                      ("problem", pa.string())])

    @arrow_udf("formatted string, loss_spans array<struct<start: long, stop: long>>, problem string")
    def formatted(turns: pa.Array) -> pa.Array:
        rows = []
        for own in turns:
            segments, problem = template.segments([(t["role"], t["text"]) for t in own.as_py()])
            spans, at = [], 0
            for text, loss in segments:
                if loss:
                    spans.append({"start": at, "stop": at + len(text)})
                at += len(text)
            rows.append({"formatted": "".join(text for text, _ in segments), "loss_spans": spans, "problem": problem})
        return pa.array(rows, kind)

    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*"))


def read_back(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Counts and digests of conversations, taken from their formatted text and loss spans alone."""
    template = template or ChatTemplate()
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    @arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = template.read(text)
            trained = "".join(template.unescape(text[s["start"]:s["stop"]]) for s in own)
            everything = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(everything.encode()).hexdigest(),
                         "loss_chars": len(trained), "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
                         "formatted_chars": len(text)})
        return pa.array(rows, kind)

    return (formatted.select("conv_id", digests("formatted", "loss_spans").alias("d"), "problem")
            .select("conv_id", "d.*", "problem"))
