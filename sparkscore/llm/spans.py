"""Find, format and mask regex matches using built-in Spark functions.

A span is a struct of ``kind``, ``start``, ``end`` (0-based code point offsets, end exclusive), ``score`` and ``base``.
Base spans come from fixed rules and are always reported; the others depend on a score.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from sparkscore.llm.expressions import let, running
from sparkscore.operators.columns import record

CONTEXT_CHARS = 40
MASK = "[REDACTED]"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``value``, ``start`` and ``end``, plus ``before`` and ``after`` context that stops at
    ``CONTEXT_CHARS`` or the adjacent match. Offsets are cumulative sums of the match and gap lengths,
    so the text is scanned twice regardless of the number of matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return record(
                value=values[i],
                start=end - length(values[i]),
                end=end,
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(running(offset_deltas, operator.add), build_match)

    def split_and_locate(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), split_and_locate)


def as_spans(
    matches: Column, kind: str, score: Callable[[Column], Column], *, base: bool
) -> Column:
    """Convert the output of ``find_matches`` to spans of the given kind."""
    return transform(
        matches,
        lambda match: record(
            kind=lit(kind),
            start=match.start,
            end=match.end,
            score=score(match),
            base=lit(base),
        ),
    )


def sort_spans(spans_by_kind: Sequence[Column]) -> Column:
    """Sort all spans by start offset, then by kind in input order. Drop scored spans nested in an earlier span."""

    def add_sort_keys(spans: Column, rank: int) -> Column:
        return transform(
            spans, lambda span: record(start=span.start, rank=lit(rank), span=span)
        )

    def drop_nested(spans: Column) -> Column:
        return let(
            running(spans.end, greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            ),
        )

    sorted_spans = sort_array(
        concat(
            *[add_sort_keys(spans, rank) for rank, spans in enumerate(spans_by_kind)]
        )
    )
    return let(sorted_spans.span, drop_nested)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each group of overlapping spans in the text with ``mask``. Spans must be in ``sort_spans`` order."""

    def extract_unmasked(
        sorted_spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses four bytes per code point, so the cost of a slice depends on its length, not its offset.
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end,
                decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32"),
            )

        return zip_with(
            array_prepend(max_ends, 0),
            array_append(sorted_spans.start, length(text)),
            slice_text,
        )

    def apply_mask(sorted_spans: Column) -> Column:
        max_ends = running(sorted_spans.end, greatest)
        parts = let(
            encode(text, "UTF-32"),
            lambda utf32_text: extract_unmasked(sorted_spans, max_ends, utf32_text),
        )
        return when(size(sorted_spans) > 0, array_join(parts, mask)).otherwise(text)

    return let(spans, apply_mask)
