"""Formats conversations for training and marks what the loss covers.

A template is a function from a list of turns to a text, and is treated as a
black box. Rendering a conversation up to one turn and up to the next, and
comparing the two, gives the span that the new turn added. If the longer text
does not begin with the shorter one, the template rewrites history, and the
turn says so. Rendering the turn once more with a placeholder shows where its
own text lies inside the span. What a template writes before the first turn
belongs to that turn's span. A template is never given an empty conversation.

A template is given every turn so far, so the work grows with the square of a
conversation's length, unless `reach` says how far the template looks back. The
default template is given up to 16 earlier turns with each new one, and every
whole conversation once, so its work grows with the length only.

Null texts and roles count as empty; turns with equal numbers are ordered by
role and text; a conversation's rows may be spread over the whole table. An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Assistant turns are <s>text</s>; others are [INST] text [/INST], with a role other than user after a colon.
CONTROL = r"(?=INST|/INST\]|s>|/s>)"
ESCAPE, UNESCAPE = re.compile(rf"([\[<]\\*){CONTROL}"), re.compile(rf"([\[<]\\*)\\{CONTROL}")
MARKED = re.compile(r"<s>(?P<answer>.*?)</s>|\[INST(?::(?P<role>[^\]]*))?\] (?P<text>.*?) \[/INST\]", re.DOTALL)
PLACEHOLDER = "\ue000"
# Earlier turns that the default template is given with each new one.
DEFAULT_REACH = 16


def escape(text: str) -> str:
    """Put one backslash more after the bracket of every control string; `unescape` takes it away."""
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """The default template: instructions in brackets, answers between sentence marks."""
    formatted = []
    for role, text in turns:
        if role == "assistant":
            formatted.append(f"<s>{escape(text)}</s>")
        else:
            name = "" if role == "user" else f":{quote(role, safe='')}"
            formatted.append(f"[INST{name}] {escape(text)} [/INST]")
    return "".join(formatted)


def read_turns(formatted: str) -> Iterator[Turn]:
    """The turns in a text that the default template made."""
    for turn in MARKED.finditer(formatted):
        if turn["answer"] is not None:
            yield "assistant", unescape(turn["answer"])
        else:
            yield "user" if turn["role"] is None else unquote(turn["role"]), unescape(turn["text"])


class Renderer:
    """Finds the span of each next turn of one conversation."""

    def __init__(self, template: Template, reach: int | None, checked: bool):
        self.template, self.reach, self.checked = template, reach, checked
        self.turns: list[Turn] = []
        self.before = ""
        # Only filled if the result is checked.
        self.everything: list[Turn] = []
        self.spans: list[str] = []

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """The span that the turn adds, the place of its text in it, and whether earlier text changed."""
        if self.reach is not None and len(self.turns) > self.reach:
            self.turns = self.turns[len(self.turns) - self.reach :]
            self.before = self.template(self.turns) if self.turns else ""
        marked = self.template([*self.turns, (role, PLACEHOLDER)])[len(self.before) :]
        self.turns.append((role, text))
        after = self.template(self.turns)
        rewritten = not after.startswith(self.before)
        span, self.before = after[len(self.before) :], after
        if self.checked:
            self.everything.append((role, text))
            self.spans.append(span)
            self.checked = not rewritten
        start, _, rest = marked.partition(PLACEHOLDER)
        return span, len(start), len(span) - len(rest), rewritten

    def finish(self) -> None:
        """Compare the joined spans with the whole conversation."""
        if self.checked and self.template(self.everything) != "".join(self.spans):
            raise ValueError(f"the template looks back more than {self.reach} turns")


SPANS = (
    "conv_id long, turn long, role string, start long, formatted string, "
    "text_start long, text_end long, loss boolean, rewritten boolean"
)


def format_turns(
    conversations: DataFrame, template: Template = instruction_template, *, reach: int | None = None
) -> DataFrame:
    """One row per turn, in order: its formatted span and where its text lies in it.

    The formatted conversation is the spans joined in order. `start` counts
    characters from its beginning; `turn` counts turns from 0. The loss covers
    the texts of assistant turns.

    `reach` is for templates whose output for a turn depends on at most so many
    turns before it, and on no turn's number; only these are rendered again. Each
    conversation is then rendered as a whole once, and a difference is an error.
    """
    if template is instruction_template and reach is None:
        reach = DEFAULT_REACH
    checked = reach is not None

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, number, position = None, None, 0, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if renderer is None or row["conv_id"] != current:
                    if renderer is not None:
                        renderer.finish()
                    current, renderer, number, position = row["conv_id"], Renderer(template, reach, checked), 0, 0
                span, start, end, rewritten = renderer.add(row["role"], row["text"])
                place = (current, number, row["role"], position, span, start, end)
                rows.append((*place, row["role"] == "assistant", rewritten))
                number, position = number + 1, position + len(span)
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
        if renderer is not None:
            renderer.finish()

    names = [field.split()[0] for field in SPANS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    kinds = [types[field.split()[1]] for field in SPANS.split(", ")]
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, SPANS)


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, all read back from its formatted text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        current, state = None, None

        def finished() -> pa.RecordBatch:
            n_turns, turns, loss_chars, loss, characters = state
            row = (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), characters)
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        yield finished()
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if row["loss"]:
                    text = unescape(row["formatted"][row["text_start"] : row["text_end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["formatted"])
        if state is not None:
            yield finished()

    return format_turns(conversations).mapInArrow(digest, DIGESTS)
