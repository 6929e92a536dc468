"""Format conversations for training using a declarative chat template.

The template is a finite-state machine whose state is the previous turn's role. Each turn is validated against it and
rendered as text segments, each with a loss mask flag. Turns remain separate rows and are ordered within range
partitions, so a conversation is never collected in one place, regardless of its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
    zip_with,
)

from sparkscore.llm.expressions import null_to_empty
from sparkscore.operators.columns import record
from sparkscore.operators.ordering import GroupOrder
from sparkscore.runtime import arrow_schema

ROLE_FIELD = "{role}"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_problems bigint"
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class Role:
    """A role's turn markers, loss mask settings and allowed transitions."""

    opening: str
    closing: str
    followed_by: Sequence[str] = ()
    loss: bool = False
    loss_on_closing: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and turn order of a chat format.

    ``other`` is the fallback for unknown roles and has ``{role}`` in its opening marker. Every marker contains one of
    the ``control_strings``. In turn text, their first character is escaped as ``&#<code>;``, as is the ``&`` of ``&#``.
    """

    begin: str
    first_roles: Sequence[str]
    roles: Mapping[str, Role]
    other: Role
    control_strings: Sequence[str]

    def __post_init__(self) -> None:
        for spec in (*self.roles.values(), self.other):
            for marker in (spec.opening, spec.closing):
                if not any(control in marker for control in self.control_strings):
                    raise ValueError(
                        f"the marker {marker!r} has no control string, so a text could forge it"
                    )
        if any(re.match("$|[&#;0-9]", control) for control in self.control_strings):
            raise ValueError(
                "a control string cannot be empty or begin with a character that escapes are made of"
            )

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        for literal, replacement in self._escapes():
            text = replace(text, lit(literal), lit(replacement))
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escaped``."""
        for char in dict.fromkeys(
            literal[0] for literal, _ in reversed(self._escapes())
        ):
            text = replace(text, lit(f"&#{ord(char)};"), lit(char))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (literal, f"&#{ord(literal[0])};{literal[1:]}")
            for literal in ("&#", *self.control_strings)
        ]

    def segments(self, role: Column, text: Column, is_first: Column) -> Column:
        """Render a turn's opening marker, content and closing marker as structs of ``text`` and ``loss``."""

        def render(spec: Role) -> Column:
            opening = replace(lit(spec.opening), lit(ROLE_FIELD), self.escaped(role))
            return array(
                record(
                    text=concat(when(is_first, self.begin).otherwise(""), opening),
                    loss=lit(False),
                ),
                record(text=self.escaped(text), loss=lit(spec.loss)),
                record(text=lit(spec.closing), loss=lit(spec.loss_on_closing)),
            )

        return coalesce(
            *[when(role == name, render(spec)) for name, spec in self.roles.items()],
            render(self.other),
        )

    def problem(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return the turn's validation error, or null if it is valid. ``state`` is null for the first turn."""
        transitions = [
            (state == name) & role.isin(*spec.followed_by)
            for name, spec in self.roles.items()
        ]
        allowed = when(state.isNull(), role.isin(*self.first_roles)).otherwise(
            reduce(lambda a, b: a | b, transitions)
        )
        may_end = role.isin([name for name, spec in self.roles.items() if spec.may_end])
        return (
            when(~role.isin(*self.roles), "unknown_role")
            .when(~allowed, "out_of_turn")
            .when(is_last & ~may_end, "unanswered")
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text into one struct of ``role`` and ``text`` per turn, using only the markers."""
        prefix, suffix = self.other.opening.split(ROLE_FIELD)
        fallback_pattern = f"{re.escape(prefix)}.*?{re.escape(suffix)}"
        openings = [
            *(re.escape(spec.opening) for spec in self.roles.values()),
            fallback_pattern,
        ]
        closings = [
            re.escape(spec.closing) for spec in (*self.roles.values(), self.other)
        ]
        pattern = lit(f"(?s)({'|'.join(openings)})(.*?)(?:{'|'.join(closings)})")

        def parse_turn(opening: Column, text: Column) -> Column:
            fallback = self.unescaped(
                substring(
                    opening, len(prefix) + 1, length(opening) - len(prefix + suffix)
                )
            )
            role = coalesce(
                *[
                    when(opening == spec.opening, name)
                    for name, spec in self.roles.items()
                ],
                fallback,
            )
            return record(role=role, text=self.unescaped(text))

        return zip_with(
            *[regexp_extract_all(formatted, pattern, group) for group in (1, 2)],
            parse_turn,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n", followed_by=("user",)),
        "user": Role("[INST] ", " [/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "[ANSWER] ", "</s>", followed_by=("user", "tool"), loss=True, may_end=True
        ),
        "tool": Role("[TOOL] ", " [/TOOL]", followed_by=("assistant", "tool")),
    },
    other=Role("[ROLE]{role}[/ROLE] ", " [END]"),
    control_strings=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[TOOL]",
        "[/TOOL]",
        "[ROLE]",
        "[/ROLE]",
        "[END]",
    ),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply the template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per turn: ``conv_id``, zero-based ``position``, ``segments`` and ``problem`` (the validation
    error, if any). Invalid turns are still formatted, so the caller decides what to drop. A null role or text is
    treated as empty, null turn numbers sort last, ties are broken by role and text, duplicate rows are kept as
    separate turns, and rows with a null ``conv_id`` form one conversation.
    """
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordering = GroupOrder(
        ["conv_id"],
        [isnull("turn"), "turn", "role", left("text", lit(32))],
        ties=["text"],
    )
    one = lit(1)
    ordered_df = ordering.accumulate(
        ordering.cut(df),
        {"n_so_far": one},
        {"n_turns": one},
        preceding={"state": "role"},
    )
    role, state = col("role"), col("state")
    return ordered_df.select(
        "conv_id",
        expr("n_so_far - 1 AS position"),
        template.segments(role, col("text"), state.isNull()).alias("segments"),
        template.problem(state, role, expr("n_so_far = n_turns")).alias("problem"),
    )


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_turns`` and checksum each conversation, to verify nothing was lost or injected.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text included in the loss. SHA-256 is sequential, so one task streams a conversation's turns, in
    constant memory.
    """
    full_text = array_join("segments.text", "")
    loss_text = template.unescaped(
        array_join(F.filter("segments", lambda segment: segment.loss).text, "")
    )
    turns = transform(
        template.parsed(full_text),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    turns_df = formatted_df.select(
        col("conv_id").cast("bigint"),
        "position",
        turns.alias("turns"),
        loss_text.alias("learned"),
        length(full_text).alias("n_chars"),
        isnotnull("problem").alias("has_problem"),
    )
    schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: row["conv_id"])
        digests = (
            dict(zip(schema.names, (conv_id, *_digest_conversation(group))))
            for conv_id, group in conversations
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        turns_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def _digest_conversation(rows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_problems = 0
    for row in rows:
        turns_hash.update("".join(row["turns"]).encode())
        loss_hash.update(row["learned"].encode())
        n_turns += len(row["turns"])
        loss_chars += len(row["learned"])
        formatted_chars += row["n_chars"]
        n_problems += row["has_problem"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_problems,
    )
