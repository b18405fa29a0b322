"""Chat formatting by a finite-state machine over roles and a declarative template.

The template marks each turn with control strings, says which role may follow
which, and whose texts a model learns to produce.  Control strings inside a
text are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
SEGMENTS = "conv_id {key}, turn_index bigint, kind string, text string, loss boolean, in_order boolean"
DIGESTS = (
    "conv_id {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, in_order boolean"
)


@dataclass(frozen=True)
class Turn:
    """How one role's turn looks: control strings around the text, and whether its text counts for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role, the roles that may follow each state, and the turn for any other role.

    Each opening and closing string is a control string.  The turn for other
    roles carries the role's name before the text, ended by ``after_name``.
    """

    turns: dict[str, Turn]
    other: Turn
    follows: dict[str, tuple[str, ...]]
    after_name: str = "[SAYS]"
    start: str = "start"
    controls: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        marks = {mark for turn in (*self.turns.values(), self.other) for mark in (turn.opening, turn.closing)}
        marks.add(self.after_name)
        if any(len(mark) < 2 or ESCAPE in mark for mark in marks):
            raise ValueError(f"control strings need two characters or more and no {ESCAPE}")
        ordered = sorted(marks, key=len, reverse=True)
        object.__setattr__(self, "controls", re.compile("(?=" + "|".join(map(re.escape, ordered)) + ")(.)", re.S))

    def escape(self, text: str) -> str:
        """``text`` without any control string: each is parted after its first character."""
        doubled = text.replace(ESCAPE, ESCAPE * 2)
        return self.controls.sub(lambda found: f"{found[1]}{ESCAPE}.", doubled)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([\\.])", lambda found: ESCAPE if found[1] == ESCAPE else "", text)

    def segments(self, state: str, role: str, text: str) -> Iterator[tuple[str, str, bool, bool]]:
        """One step of the machine: the turn's (kind, text, loss, in order) from the last ``state``."""
        in_order = role in self.follows.get(state, ())
        turn = self.turns.get(role, self.other)
        name = "" if role in self.turns else self.escape(role) + self.after_name
        yield "opening", turn.opening + name, False, in_order
        yield "text", self.escape(text), turn.loss, in_order
        yield "closing", turn.closing, False, in_order

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """The (role, text) of one formatted turn."""
        for role, turn in (*self.turns.items(), ("", self.other)):
            if formatted.startswith(turn.opening):
                text = formatted[len(turn.opening) : formatted.index(turn.closing, len(turn.opening))]
                if turn is self.other:
                    role, text = text.split(self.after_name, 1)
                return self.unescape(role), self.unescape(text)
        raise ValueError("no turn begins here")


INSTRUCTION_TEMPLATE = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=Turn("[TURN]", "[/TURN]"),
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def in_turn_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation whole in one partition and sorted, so that tasks can stream through it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """The text segments of each conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    play no part.  The result has three segments a turn: ``conv_id``,
    ``turn_index`` (from 0), ``kind`` (opening, text, closing), ``text``,
    ``loss`` (whether the model learns this segment) and ``in_order`` (whether
    the machine allows this role here).  Joined, a conversation's segments
    are its formatted text.

    Turns are sorted by ``turn`` (NULL first), then role and text; repeated
    rows are turns of their own.  A NULL text is empty; a NULL role is the
    role without a name.  Turns out of order are flagged and formatted all
    the same.  A task holds one batch of turns, however long a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, index = None, template.start, -1
        for batch in batches:
            out: list[tuple] = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if index < 0 or conv_id != current:
                    current, state, index = conv_id, template.start, -1
                index += 1
                role = role or ""
                out += [(conv_id, index, *segment) for segment in template.segments(state, role, text or "")]
                state = role
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), [batch.schema.types[0], *kinds])],
                    names=["conv_id", "turn_index", "kind", "text", "loss", "in_order"],
                )

    key = turns.schema["conv_id"].dataType
    kinds = [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
    ordered = in_turn_order(turns.select("conv_id", "turn", "role", "text"), "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, SEGMENTS.format(key=key.simpleString()))


class Digest:
    """What one conversation's formatted text says when it is read back, turn by turn."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order, self.open = True, ""

    def add(self, template: Template, kind: str, text: str, loss: bool, in_order: bool) -> None:
        self.open += text
        self.formatted_chars += len(text)
        self.in_order &= in_order
        if loss:
            learned = template.unescape(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode("utf-8", "surrogatepass"))
        if kind == "closing":
            role, said = template.read_turn(self.open)
            self.turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
            self.n_turns, self.open = self.n_turns + 1, ""

    def row(self) -> tuple:
        turns, loss = self.turns.hexdigest(), self.loss.hexdigest()
        return self.n_turns, turns, self.loss_chars, loss, self.formatted_chars, self.in_order


def conversation_digests(segments: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation, read back from the result of ``format_conversations``.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn; ``loss_chars`` and ``loss_sha256`` cover the learned texts without
    escapes.  ``in_order`` tells whether the machine accepts the conversation.
    Segments must come straight from ``format_conversations``, whose order
    the tasks rely on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, key = None, None, None
        for batch in batches:
            key, out = batch.schema.types[0], []
            for conv_id, *segment in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != current:
                    out += [(current, *digest.row())] if digest else []
                    current, digest = conv_id, Digest()
                digest.add(template, *segment)
            yield from _batch(out, key)
        yield from _batch([(current, *digest.row())] if digest else [], key)

    def _batch(rows: list[tuple], key: pa.DataType) -> Iterator[pa.RecordBatch]:
        if rows:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), [key, *kinds])]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    text, count = pa.string(), pa.int64()
    kinds = [count, text, count, text, count, pa.bool_()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    key = segments.schema["conv_id"].dataType.simpleString()
    return segments.select("conv_id", "kind", "text", "loss", "in_order").mapInArrow(run, DIGESTS.format(key=key))
