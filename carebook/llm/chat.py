"""Chat formatting from a declarative template, with turn-order checks and loss flags.

A finite-state machine over the roles says whether the turns are in order.  Each turn becomes
three segments: an opening that names the role, the text, and an end.  Only texts of the learnt
roles carry the loss flag.  Control strings inside texts are escaped by a backslash after their
first character, and reading a formatted conversation removes it again.  All of it is built-in
column functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.llm.columns import pick


@dataclass(frozen=True)
class Template:
    """Control strings around role and text, the roles to learn, and the roles that may follow each."""

    open: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def _control(self) -> tuple[str, str]:
        strings = (self.open, self.text, self.end)
        firsts = "".join(sorted({re.escape(x[0]) for x in strings}))
        return f"(?<=[{firsts}])", "(?:" + "|".join(re.escape(x[1:]) for x in strings) + ")"

    def escaped(self, text: Column) -> Column:
        """No control string is left in the result; ``plain`` gives the text back."""
        first, rest = self._control()
        return F.regexp_replace(text, rf"{first}(\\*{rest})", r"\\$1")

    def plain(self, text: Column) -> Column:
        first, rest = self._control()
        return F.regexp_replace(text, rf"{first}\\(\\*{rest})", "$1")

    def in_order(self, roles: Column) -> Column:
        """Whether the machine accepts the roles, from ``start`` to one of the final roles."""
        steps = F.array(*[F.lit(f"{a}>{b}") for a, after in self.follows.items() for b in after])
        last = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(
            F.array_contains(steps, F.concat(state, F.lit(">"), F.coalesce(role, F.lit("")))), role).otherwise("wrong"))
        return last.isin(*self.final)


def format_conversations(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` and ``segments`` of ``text`` and ``loss``.

    Turns are taken by number; turns that share one are ordered by role, then text, nulls first.
    Every turn is formatted, also where the order is wrong.  Null roles and texts count as empty,
    and rows with a null conversation form one conversation.  A conversation is one output row, so
    its turns meet in one task.
    """
    plain = pick(turns, id_col, turn_col, role_col, text_col).toDF("conv_id", "turn", "role", "text")
    grouped = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        opening = F.concat(F.lit(template.open), template.escaped(role), F.lit(template.text))
        parts = ((opening, F.lit(False)), (template.escaped(text), role.isin(*template.learnt)),
                 (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(x.alias("text"), loss.alias("loss")) for x, loss in parts])

    return grouped.select("conv_id", template.in_order(F.col("turns.role")).alias("in_order"),
                          F.flatten(F.transform("turns", segments)).alias("segments"))


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` and ``learnt``.

    ``turns`` has role and text of each turn, parsed from the joined segments; ``learnt`` is all
    text under the loss flag.
    """
    whole = F.array_join(F.transform("segments", lambda x: x["text"]), "")

    def turn(part: Column) -> Column:
        sides = F.split(part, re.escape(template.text), 2)
        role = F.substr(sides[0], F.lit(len(template.open) + 1))
        return F.struct(template.plain(role).alias("role"), template.plain(sides[1]).alias("text"))

    parts = F.split("formatted", re.escape(template.end), -1)
    marked = F.filter("segments", lambda x: x["loss"])
    return formatted.withColumn("formatted", whole).select(
        "conv_id", "formatted", F.transform(F.slice(parts, 1, F.size(parts) - 1), turn).alias("turns"),
        F.array_join(F.transform(marked, lambda x: template.plain(x["text"])), "").alias("learnt"))
