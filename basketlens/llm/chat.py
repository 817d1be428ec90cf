"""Chat formatting: conversations as training text, with the parts that count for the loss marked.

A template declares, for each role, the markers around a turn and whether its text is learned.  A
finite-state machine over the roles checks the order of turns.  A text may hold the template's own markers; they are
escaped, so that the formatted text can always be read back exactly.

Turns are read as a sorted stream, so a conversation may be of any length.  Null texts and roles count as
empty.  A turn with an undeclared role is written with its name and never learned.  Turns out of order are
formatted as well, but flagged.  Rows that share a turn number follow each other by role, then text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """Markers around a role's text, and whether the text counts for the loss."""

    start: str
    end: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Markers for each role, and the order of roles as a machine: state -> roles that may follow.

    A state is the last role; ``None`` is the start.  Undeclared roles stand between ``other`` markers, name first.
    """

    turns: Mapping[str, Turn]
    follow: Mapping[str | None, frozenset[str]]
    other: Turn
    name_end: str

    def __post_init__(self) -> None:
        marks = self.marks()
        firsts = {m[0] for m in marks}
        if any(len(m) < 2 or ESCAPE in m or firsts & set(m[1:]) for m in marks):
            raise ValueError("a marker needs two characters or more, no escape, and no marker's first character later on")

    def marks(self) -> list[str]:
        every = [*self.turns.values(), self.other]
        return sorted({self.name_end, *(t.start for t in every), *(t.end for t in every)})

    def escaper(self) -> Callable[[str], str]:
        """Breaks every marker inside a text behind its first character."""
        broken = re.compile("(?=" + "|".join(map(re.escape, self.marks())) + ")(.)", re.DOTALL)
        return lambda text: broken.sub(lambda m: m[1] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))

    def parser(self) -> Callable[[str], Iterator[tuple[str, str]]]:
        """Reads (role, text) of each turn back from formatted text."""
        roles = {t.start: role for role, t in self.turns.items()}
        mark = re.compile("|".join(map(re.escape, self.marks())))

        def parse(formatted: str) -> Iterator[tuple[str, str]]:
            role, begin = None, 0
            for m in mark.finditer(formatted):
                if m[0] in roles:
                    role, begin = roles[m[0]], m.end()
                elif m[0] == self.other.start:
                    begin = m.end()
                elif m[0] == self.name_end:
                    role, begin = unescape(formatted[begin : m.start()]), m.end()
                else:
                    yield role, unescape(formatted[begin : m.start()])

        return parse


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCTIONS = Template(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", learned=True),
    },
    follow={
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    other=Turn("[ROLE]", "[/ROLE]"),
    name_end="[TEXT]",
)

SEGMENTS = "conv_id long, position long, in_order boolean, segments array<struct<text: string, learned: boolean>>"


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row for each turn of (conv_id, turn, role, text): its position from 0 on, whether its role may
    stand there, and its segments of text, each with its loss flag."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape, conv, state, position = template.escaper(), object(), None, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conv:
                    conv, state, position = conv_id, None, 0
                own = template.turns.get(role)
                name = [] if own else [(escape(role), False), (template.name_end, False)]
                own = own or template.other
                parts = [(own.start, False), *name, (escape(text), own.learned), (own.end, False)]
                segments = [{"text": t, "learned": learned} for t, learned in parts]
                in_order = role in template.follow.get(state, ())
                rows.append({"conv_id": conv_id, "position": position, "in_order": in_order, "segments": segments})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_TYPES)

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(run, SEGMENTS)


_SEGMENT_TYPES = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))),
])


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read formatted turns back: count, length and digests of each conversation's turns and learned text."""

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse, conv, state = template.parser(), None, None

        def ended() -> list:
            return [conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]]

        for batch in batches:
            done = []
            for conv_id, segments, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conv:
                    done += [ended()] if state else []
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in parse(whole):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape("".join(s["text"] for s in segments if s["learned"]))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(whole)
                state[5] &= in_order
            if done:
                columns = [pa.array(c, t) for c, t in zip(zip(*done), _DIGEST_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(ended(), _DIGEST_TYPES)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return ordered.select("conv_id", "segments", "in_order").mapInArrow(run, kind)


_DIGEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
