"""Chat formatting using a finite-state machine over roles, driven by a declarative template.

The state is the role of the previous turn. The template defines the allowed transitions, each
role's delimiters, and which roles are included in the loss mask. Long conversations are processed
in slices of turns, each starting from the final state of the previous slice.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, islice, permutations, product
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    floor,
    lag,
    last,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfrank.llm.frames import sanitize_text
from shelfrank.operators.joins import lookup_join

TURNS_PER_CHUNK = 256

_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " valid boolean"
)


@dataclass(frozen=True)
class Role:
    """A chat role, representing one state of the state machine.

    Attributes:
        opening: The delimiter before the role's text.
        closing: The delimiter after the role's text.
        followers: The roles allowed in the next turn.
        learnt: Whether the role's text is included in the loss mask.
        final: Whether a conversation may end with this role.
    """

    opening: str
    closing: str
    followers: tuple[str, ...]
    learnt: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Rules for validating and formatting conversations.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    any delimiter. This prevents turn injection, and removing the escapes restores the original.

    Attributes:
        openers: The roles allowed in the first turn.
        stranger: The prefix, separator and suffix that delimit the name and text of a role not
            defined in the template.
        learn_closing: Whether turns in the loss mask also include their closing delimiter, so the
            model learns when to stop.
    """

    roles: Mapping[str, Role]
    openers: tuple[str, ...]
    stranger: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learn_closing: bool = False

    def __post_init__(self) -> None:
        openings = [*(role.opening for role in self.roles.values()), self.stranger[0]]
        delimiters = self._controls
        if (
            len(set(openings)) < len(openings)
            or any(len(delimiter) < 2 or "\\" in delimiter for delimiter in delimiters)
            or any(a in b for a, b in permutations(delimiters, 2))
            or any(
                b.startswith(a[i:])
                for a, b in product(delimiters, delimiters)
                for i in range(1, len(a))
            )
        ):
            raise ValueError(
                "roles need their own openings, and control strings two or more characters, no"
                " backslash and no overlap with each other"
            )

    @cached_property
    def _controls(self) -> list[str]:
        delimiters = {
            d for role in self.roles.values() for d in (role.opening, role.closing)
        }
        return sorted(delimiters | set(self.stranger))

    @cached_property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self._controls))

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `role` is a valid transition from `state`. The initial state is null."""
        transitions = [
            state.eqNullSafe(name) & role.isin(list(spec.followers))
            for name, spec in self.roles.items()
        ]
        return reduce(or_, transitions, state.isNull() & role.isin(list(self.openers)))

    def accepts(self, state: Column) -> Column:
        """Return whether a conversation may end in `state`."""
        return state.isin([name for name, role in self.roles.items() if role.final])

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as an array of `(text, loss)` segments."""

        def escape(value: Column) -> Column:
            return regexp_replace(value, rf"(?s)(?=\\|{self._any_control}).", r"$0\\")

        def to_segments(*parts: tuple[Column | str, bool]) -> Column:
            aliased = (
                (lit(part).alias("text"), lit(loss).alias("loss"))
                for part, loss in parts
            )
            return array(*(struct(*fields) for fields in aliased))

        prefix, separator, suffix = self.stranger
        parts = (prefix, escape(role), separator, escape(text), suffix)
        result = to_segments(*((part, False) for part in parts))
        for name, spec in self.roles.items():
            closing = (spec.closing, spec.learnt and self.learn_closing)
            role_segments = to_segments(
                (spec.opening, False), (escape(text), spec.learnt), closing
            )
            result = when(role == name, role_segments).otherwise(result)
        return result

    @staticmethod
    def unescape(text: str) -> str:
        """Remove escape backslashes to restore a turn's original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield `(role, text)` for each turn."""
        role_names = {role.opening: name for name, role in self.roles.items()}
        parts = re.split(f"({self._any_control})", formatted)
        pairs = zip(parts[1::2], map(self.unescape, parts[2::2]), strict=True)
        for opening, text in pairs:
            yield (
                (role_names[opening], text)
                if opening in role_names
                else (text, next(pairs)[1])
            )
            next(pairs)


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", ("user",)),
        "user": Role("[INST]", "[/INST]", ("assistant",)),
        "assistant": Role("<s>", "</s>", ("user", "tool"), learnt=True, final=True),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
    openers=("system", "user"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_slice: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of `(conv_id, turn, role, text)`; other columns are ignored.

    Returns one row per turn with `conv_id`, a zero-based `position`, `segments`, `in_order`
    (whether the role transition is allowed) and `valid` (whether the whole conversation is valid).
    Invalid conversations are still formatted.

    A null text or role is treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and then text, and duplicate rows count as separate turns.
    """
    slice_number = floor(turns_df["turn"] / turns_per_slice).alias("number")
    sliced_df = turns_df.select(
        struct("conv_id", slice_number).alias("slice"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    role = col("role")
    state = col("state")
    row_number = col("place")
    slice_window = Window.partitionBy("slice").orderBy("turn", "role", "text")
    transitions_df = sliced_df.withColumns(
        {
            "place": F.row_number().over(slice_window),
            "state": lag("role").over(slice_window),
        }
    )

    conv_window = Window.partitionBy("slice.conv_id").orderBy(
        asc_nulls_last("slice.number")
    )
    full_conv_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_valid_slice = col("sound") & template.allows(col("entry"), col("first"))
    slice_summary_df = (
        transitions_df.groupBy("slice")
        .agg(
            count("*").alias("turns"),
            min_by("role", "place").alias("first"),
            max_by("role", "place").alias("last"),
            bool_and((row_number == 1) | template.allows(state, role)).alias("sound"),
        )
        .withColumn("entry", lag("last").over(conv_window))
        .select(
            "slice",
            "entry",
            (F.sum("turns").over(conv_window) - col("turns")).alias("earlier"),
            bool_and(is_valid_slice).over(full_conv_window).alias("sound"),
            last("last").over(full_conv_window).alias("end"),
        )
    )
    return lookup_join(transitions_df, slice_summary_df, ["slice"]).select(
        "slice.conv_id",
        (col("earlier") + row_number - 1).alias("position"),
        template.segments(role, col("text")).alias("segments"),
        template.allows(coalesce("state", "entry"), role).alias("in_order"),
        (col("sound") & template.accepts(col("end"))).alias("valid"),
    )


def _audit_conversation(rows: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        formatted_chars += len(formatted)
        for role, text in template.read_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        loss_text = template.unescape(
            "".join(s["text"] for s in row["segments"] if s["loss"])
        )
        loss_chars += len(loss_text)
        loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        row["valid"],
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums to compare against the source.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256`, over each newline-terminated role
    and text; `loss_chars` and `loss_sha256`, over the unescaped text in the loss mask;
    `formatted_chars` and `valid`. SHA-256 cannot be parallelized, so each conversation is streamed
    through a single task, one turn at a time.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_type = to_arrow_type(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        audits = (
            (conv_id, *_audit_conversation(turns, template))
            for conv_id, turns in conversations
        )
        while batch_rows := list(islice(audits, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, arrow_type))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(audit_partition, schema)
