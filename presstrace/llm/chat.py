"""Chat formatting: validate turn order with a state machine over roles, and render turns as template segments."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presstrace.functions.evaluation import evaluate_once
from presstrace.functions.instants import floor_div
from presstrace.llm.arrays import rows_to_arrow_table
from presstrace.llm.frames import text_or_empty
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import SLICE_COL, with_neighbours

SLICE_TURNS = 4096

_NULL_TURN_SENTINEL = (1 << 63) - 1
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, turn format and loss mask settings for a chat.

    The state machine tracks the most recent role. A conversation must start with one of ``first_roles``, follow the
    transitions in ``next_roles`` and end with one of ``last_roles``. A turn is rendered as
    ``opening role after_role text closing separator``.

    To prevent control string injection, ``escape`` is inserted after the first character of every control string in
    the text, and before every ``escape``. Removing each escape and keeping the next character restores the text.
    """

    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = True

    def __post_init__(self) -> None:
        if (
            len(self.escape) != 1
            or not self.after_role
            or self.escape in self.after_role
        ):
            raise ValueError(
                "the escape must be one character, and after_role must be some text without it"
            )
        if any(len(control) < 2 or self.escape in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, none of them the escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings reserved in formatted text."""
        return self.opening, self.closing, *self.other_controls

    def fault(self, prev_role: Column, role: Column, is_last: Column) -> Column:
        """Return the error code for a role transition, or null if valid. ``prev_role`` is null on the first turn."""
        transition_checks = (
            prev_role.eqNullSafe(source) & role.isin(*targets)
            for source, targets in self.next_roles.items()
        )
        known_roles = {
            *self.first_roles,
            *self.next_roles,
            *(name for targets in self.next_roles.values() for name in targets),
        }
        return (
            F.when(~role.isin(*sorted(known_roles)), "unknown_role")
            .when(prev_role.isNull() & ~role.isin(*self.first_roles), "bad_start")
            .when(
                prev_role.isNotNull() & ~reduce(or_, transition_checks, F.lit(False)),
                "out_of_order",
            )
            .when(is_last & ~role.isin(*self.last_roles), "bad_end")
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of four segments, each with a ``kind``, ``text`` and ``loss`` flag."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.opening),
            self._escaped(role, self.after_role),
            F.lit(self.after_role),
        )
        parts = (
            ("header", header, F.lit(False)),
            ("content", self._escaped(text), is_trained),
            ("closing", F.lit(self.closing), is_trained & F.lit(self.train_closing)),
            ("separator", F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(
                F.struct(
                    F.lit(kind).alias("kind"),
                    part_text.alias("text"),
                    loss.alias("loss"),
                )
                for kind, part_text, loss in parts
            )
        )

    def parse(self, turn: Column) -> tuple[Column, Column]:
        """Parse a formatted turn into its original role and text."""
        escape = re.escape(self.escape)
        role_delimiter = re.escape(self.after_role)
        role = F.regexp_extract(
            turn,
            rf"(?s)\A{re.escape(self.opening)}((?:{escape}.|(?!{role_delimiter}).)*+)",
            1,
        )
        header_length = F.length(role) + len(self.opening + self.after_role)
        text = F.substring(
            turn,
            header_length + 1,
            F.length(turn) - header_length - len(self.closing + self.separator),
        )
        return self.unescaped(role), self.unescaped(text)

    def unescaped(self, text: Column) -> Column:
        """Unescape a role or text."""
        unescaped_text = F.regexp_replace(
            text, f"(?s){re.escape(self.escape)}(.)", "$1"
        )
        return F.when(text.contains(self.escape), unescaped_text).otherwise(text)

    def _escaped(self, text: Column, *delimiters: str) -> Column:
        escape_before = (self.escape, *delimiters)
        patterns = [f"(?={re.escape(marker)})" for marker in escape_before]
        patterns += [
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        needs_escaping = reduce(
            or_, (text.contains(marker) for marker in (*escape_before, *self.controls))
        )
        return F.when(
            needs_escaping,
            F.regexp_replace(text, "|".join(patterns), f"\\{self.escape}"),
        ).otherwise(text)


CHATML = ChatTemplate()


class FormattedChats(NamedTuple):
    """Formatted ``turns`` and their turn-order validation errors (``faults``)."""

    turns: DataFrame
    faults: DataFrame

    def accepted(self) -> DataFrame:
        """Return the turns of conversations with no validation errors."""
        invalid_conversations = LookupTable(
            self.faults.select(_conversation_key()).distinct(), ["conversation"]
        )
        return invalid_conversations.attach(
            self.turns.select("*", _conversation_key()), "left_anti", ["segments"]
        ).drop("conversation")


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, slice_turns: int = SLICE_TURNS
) -> FormattedChats:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each row's text is replaced with ``segments``. Concatenating the segment texts in turn order gives the formatted
    conversation. Invalid turns are also reported with their ``fault``. They are still formatted, and validation
    continues from their role, so the caller sees every error and can decide what to drop.

    Text is never shuffled, and conversations need not fit in one task. Validation only needs the roles and runs over
    slices of ``slice_turns`` turn numbers, each starting from the final state of the previous slice.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows count as separate turns, but only the first error is reported per turn number and role. Rows with a
    null ``conv_id`` form one conversation. Text is never truncated, and empty input gives empty results.
    """
    role = text_or_empty("role").alias("role")
    normalised = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role,
        text_or_empty("text").alias("text"),
    )
    formatted = normalised.withColumn(
        "segments", template.segments(F.col("role"), F.col("text"))
    ).drop("text")

    turn_counts = normalised.groupBy(_conversation_key(), _turn_sort_key()).agg(
        F.count("*").alias("copies")
    )
    step = F.struct("place", "copies").alias("step")
    slice_id = floor_div(F.col("place.turn"), slice_turns)
    sliced = turn_counts.select(
        "conversation", step, F.coalesce(slice_id, F.lit(0)).alias(SLICE_COL)
    )
    with_adjacent_steps = with_neighbours(
        sliced.repartition("conversation", SLICE_COL),
        ["conversation"],
        ["step"],
        ["step"],
    )
    prev_role = F.col("step_before.place.role")
    role = F.col("step.place.role")
    has_duplicates = F.col("step.copies") > 1
    is_last = F.isnull("step_after")
    fault = F.coalesce(
        template.fault(prev_role, role, is_last & ~has_duplicates),
        F.when(has_duplicates, template.fault(role, role, is_last)),
    )
    turn_number = F.nullif("step.place.turn", F.lit(_NULL_TURN_SENTINEL)).alias("turn")
    validated = with_adjacent_steps.select(
        "conversation.conv_id", turn_number, role, fault.alias("fault")
    )
    return FormattedChats(formatted, validated.where(F.isnotnull("fault")))


def audit_chats(
    formatted: FormattedChats, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of :func:`format_chats` and summarise each conversation. Requires integer conversation ids.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, as parsed from the formatted text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. ``first_fault`` is null for
    valid conversations. SHA-256 does not support partial aggregation, so each conversation's turns are streamed
    through a single task in constant memory.
    """
    with_segments = formatted.turns.withColumn(
        "segments", evaluate_once(F.col("segments"))
    )
    rendered = with_segments.withColumn(
        "written", evaluate_once(F.array_join("segments.text", ""))
    )
    role, text = template.parse(F.col("written"))
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    turns = rendered.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        template.unescaped(loss_text).alias("trained"),
        F.length("written").alias("chars"),
    )
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    digests = sorted_turns.mapInArrow(
        _summarise_conversations, from_arrow_schema(_AUDIT_SCHEMA)
    )
    first_faults = formatted.faults.groupBy(F.col("conv_id").alias("faulty")).agg(
        F.min_by("fault", _turn_sort_key()).alias("first_fault")
    )
    return digests.join(
        first_faults, F.col("conv_id").eqNullSafe(F.col("faulty")), "left"
    ).drop("faulty")


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _turn_sort_key() -> Column:
    return F.struct(
        F.coalesce("turn", F.lit(_NULL_TURN_SENTINEL)).alias("turn"), "role"
    ).alias("place")


def _summarise_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarise(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        turns_hash, loss_hash = sha256(), sha256()
        num_turns = loss_chars = formatted_chars = 0
        for _, _, role, text, loss_text, chars in turns:
            turns_hash.update(f"{role}\n{text}\n".encode())
            loss_hash.update(loss_text.encode())
            num_turns = num_turns + 1
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + chars
        return (
            conv_id,
            num_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    summaries = (
        summarise(*conversation) for conversation in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(summaries, 10_000)):
        yield from rows_to_arrow_table(chunk, _AUDIT_SCHEMA).to_batches()
