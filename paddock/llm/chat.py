"""Chat formatting: role order checked by a state machine, text emitted with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which turns are learned.

    A turn is ``<|role|>text</s>``. Control strings inside roles and texts are broken up by the
    ``escape`` character, which is doubled where it occurs itself. ``follows`` gives for each state
    (a role, or ``start``) the roles that may come next, and ``last`` those that may end it. The end mark
    is one of the guarded strings, and no role between ``opening`` and ``closing`` can spell it.
    """

    opening: str = "<|"
    closing: str = "|>"
    end: str = "</s>"
    escape: str = "\\"
    guarded: tuple[str, ...] = ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self) -> None:
        if self.end not in self.guarded or self.end.startswith(self.opening):
            raise ValueError("the end mark must be guarded and must not begin like a turn")


def _escaped(text: Column, t: ChatTemplate) -> Column:
    """Double the escape character, then put one behind the first character of control strings."""
    text = F.replace(text, F.lit(t.escape), F.lit(2 * t.escape))
    for control in t.guarded:
        text = F.replace(text, F.lit(control), F.lit(control[0] + t.escape + control[1:]))
    return text


def _unescaped(text: Column, t: ChatTemplate) -> Column:
    mark = "\\" + t.escape
    return F.regexp_replace(text, f"{mark}({mark}?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments``.

    ``segments`` is an array of ``(text, loss)`` whose texts join to the formatted conversation.
    ``valid`` tells whether the roles come in an order that the template allows; other
    conversations are formatted all the same. Null roles and texts count as empty; turns with equal
    numbers are ordered by role and text.
    """
    t = template
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    moves = F.create_map(*(F.lit(x) for state, roles in t.follows.items() for role in roles for x in (f"{state}>{role}", role)))
    state = F.aggregate("turns", F.lit("start"), lambda s, x: F.coalesce(
        F.try_element_at(moves, F.concat(s, F.lit(">"), x["role"])), F.lit("failed")))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        part(F.concat(F.lit(t.opening), _escaped(x["role"], t), F.lit(t.closing)), F.lit(False)),
        part(_escaped(x["text"], t), x["role"].isin(*t.learned)),
        part(F.lit(t.end), F.lit(False)))))
    return rows.select("conv_id", state.isin(*t.last).alias("valid"), segments.alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, with control strings restored."""
    t = template
    pieces = F.split(formatted, "\\Q" + t.end + "\\E")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    begin = len(t.opening) + 1

    def parse(piece: Column) -> Column:
        role = F.substring_index(piece, t.closing, 1)
        return F.struct(_unescaped(F.substring(role, begin, 1 << 30), t).alias("role"),
                        _unescaped(F.substr(piece, F.length(role) + len(t.closing) + 1), t).alias("text"))

    return F.transform(pieces, parse)


def learned_text(segments: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, with control strings restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"], template)), "")


def describe_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted form."""
    rows = format_conversations(turns, template)
    rows = rows.select("conv_id", "valid", formatted_text("segments").alias("formatted"),
                       learned_text("segments", template).alias("learned"))
    rows = rows.withColumn("turns", read_turns("formatted", template))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
