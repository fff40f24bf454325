"""Format conversations with any chat template and locate each turn's span in the output.

A template is an opaque function from a list of messages to text. The formatter renders successively
longer prefixes of the conversation; the text that each one appends is that turn's span. If an output
doesn't start with the previous output, the template has rewritten earlier text and all spans are unreliable.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom.llm.batches import (
    rows_to_batches,
    configure_session,
    batches_to_rows,
    text_or_empty,
)
from stockroom.operators.ordering import Ordering, RowNumber

# Ties are broken by a text prefix of this length and then by a hash, which keeps the sort keys small.
_TEXT_PREFIX_LENGTH = 32
_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "opening", "text_hash")
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"first_turn bigint, n_turns int, text string, turn_spans {_SPANS_TYPE}, loss_spans {_SPANS_TYPE}, rewritten_at bigint"


class Message(NamedTuple):
    """A single conversation turn, as passed to a template."""

    role: str
    text: str


Template = Callable[[Sequence[Message]], str]
Span = tuple[int, int]


class Rendering(NamedTuple):
    """Rendered text with either its spans in code points or the index of the turn that rewrote earlier output."""

    text: str
    turn_spans: list[Span] | None
    loss_spans: list[Span] | None
    rewritten_at: int | None


class InstructTemplate:
    """Render ``[INST]question[/INST][REPLY]answer</s>``, or ``[ROLE]name[TEXT]text[/TEXT]`` for other roles.

    Control strings in a message are escaped by inserting a backslash after their first character, even if
    backslashes are already there. This prevents turn injection and lets ``parse`` restore the text exactly.
    """

    #: Declares that rendering a conversation equals concatenating its independently rendered turns.
    renders_turns_alone = True

    _CONTROL = r"((?:<(?=\\*/?s>)|\[(?=\\*(?:/?INST|REPLY|ROLE|/?TEXT)\])))"
    _TO_ESCAPE, _ESCAPED = re.compile(_CONTROL), re.compile(_CONTROL + r"\\")
    _TURN = re.compile(
        r"\[INST\](.*?)\[/INST\]|\[REPLY\](.*?)</s>|\[ROLE\](.*?)\[TEXT\](.*?)\[/TEXT\]",
        re.DOTALL,
    )

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(self._turn(role, self.escape(text)) for role, text in messages)

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return (
            self._TO_ESCAPE.sub(r"\1\\", text) if "]" in text or ">" in text else text
        )

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return self._ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[Message]:
        """Parse formatted text back into its messages."""
        for turn in self._TURN.finditer(formatted):
            role = (
                "user"
                if turn[1] is not None
                else "assistant" if turn[2] is not None else self.unescape(turn[3])
            )
            yield Message(role, self.unescape(turn[turn.lastindex]))

    def _turn(self, role: str, text: str) -> str:
        if role == "user":
            return f"[INST]{text}[/INST]"
        if role == "assistant":
            return f"[REPLY]{text}</s>"
        return f"[ROLE]{self.escape(role)}[TEXT]{text}[/TEXT]"


def render(
    template: Template,
    messages: Sequence[Message],
    loss_roles: Collection[str] = ("assistant",),
) -> Rendering:
    """Render a conversation prefix by prefix. A loss span covers a turn's text, excluding its template markers.

    Markers are detected by rendering the turn with two different placeholder texts and taking the
    common prefix and suffix of the outputs. Any preamble belongs to the first turn.
    """
    previous, turn_spans, loss_spans = "", [], []
    for index, message in enumerate(messages):
        current = template(messages[: index + 1])
        if not current.startswith(previous):
            return Rendering(template(messages), None, None, index)
        turn_spans.append((len(previous), len(current)))
        if message.role in loss_roles:
            probe_a, probe_b = (
                template([*messages[:index], Message(message.role, text)])[
                    len(previous) :
                ]
                for text in "01"
            )
            start = min(
                len(previous) + _common_prefix_length(probe_a, probe_b), len(current)
            )
            loss_spans.append(
                (
                    start,
                    max(
                        len(current)
                        - _common_prefix_length(probe_a[::-1], probe_b[::-1]),
                        start,
                    ),
                )
            )
        previous = current
    return Rendering(previous, turn_spans, loss_spans, None)


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int | None = None,
    restart: bool = False,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into one templated ``text`` per conversation.

    The result has ``conv_id``, ``first_turn`` (zero-based), ``n_turns``, ``text``, ``turn_spans``,
    ``loss_spans`` and ``rewritten_at``. ``rewritten_at`` is the first turn that made the template change
    its earlier output, in which case the spans are null.

    Each conversation is rendered in one task, in time quadratic in its turns. ``part_turns`` splits long ones into
    rows of up to that many turns, whose texts concatenate to the full output. This raises an error unless the
    template sets ``renders_turns_alone``, or ``restart`` is set to render each part as a separate conversation.

    Null roles and texts are treated as empty, null turns sort last, and rows with a null ``conv_id`` form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns
    are ignored, and empty input gives empty output.
    """
    if part_turns and not (restart or getattr(template, "renders_turns_alone", False)):
        raise ValueError(
            "This template can't be continued in parts. Render whole conversations, or restart each part"
        )
    configure_session(turns.sparkSession)
    df = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "opening": F.left("text", F.lit(_TEXT_PREFIX_LENGTH)),
            "text_hash": F.xxhash64("text"),
        }
    )
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_formatted_rows() -> Iterator[tuple]:
            for (conv_id, first_turn), part in groupby(
                batches_to_rows(batches), itemgetter(0, 1)
            ):
                messages = [Message(*row[2:]) for row in part]
                text, turn_spans, loss_spans, rewritten_at = render(
                    template, messages, loss_roles
                )
                rewritten_at = (
                    None if rewritten_at is None else first_turn + rewritten_at
                )
                yield conv_id, first_turn, len(
                    messages
                ), text, turn_spans, loss_spans, rewritten_at

        return rows_to_batches(iter_formatted_rows(), arrow_schema)

    parts = (
        _partition_into_parts(df, part_turns)
        if part_turns
        else df.repartition("conv_id").withColumn("first", F.lit(0))
    )
    sorted_df = parts.sortWithinPartitions("conv_id", "first", *_SORT_COLUMNS).select(
        "conv_id", "first", "role", "text"
    )
    return sorted_df.mapInArrow(format_partition, schema)


def _partition_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add the index of the ``first`` turn in each row's part, and colocate each part in one partition."""
    ordering = Ordering.sample(df, "conv_id", _SORT_COLUMNS)
    turn_index = F.col("position") - 1
    parts = ordering.with_columns(df, position=RowNumber()).withColumn(
        "first", turn_index - turn_index % part_turns
    )
    # A part can only span partitions if a skewed conversation was split into slices.
    return parts.repartition("conv_id", "first") if ordering.cuts else parts


def _common_prefix_length(left: str, right: str) -> int:
    return next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
