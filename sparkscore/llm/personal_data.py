"""Detect personally identifiable information (PII) with built-in Spark functions and no shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their score. The patterns use possessive quantifiers and only start matching at the beginning of
a character run, so very long runs take linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from sparkscore.llm.expressions import let, null_to_empty, total, with_struct_fields
from sparkscore.llm.spans import as_spans, sort_spans, mask_spans, find_matches
from sparkscore.operators.columns import record

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "part",
    "isbn",
    "sku",
    "tracking",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether a string of digits and uppercase letters passes the IBAN mod-97 checksum."""

    def step(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), step) == 1


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    return let(
        replace(value, lit(" ")),
        lambda account: length(account).between(15, 34) & passes_mod97(account),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``score`` is the score of a validated match before context adjustment."""

    kind: str
    pattern: str
    score: float
    context_words: Sequence[str]
    confirm: Callable[[Column], Column] = isnotnull
    base: bool = False

    def spans(self, text: Column, min_score: float) -> Column:
        """Return the validated matches that score at least ``min_score``, or all of them if ``base`` is set."""
        validated = F.filter(
            find_matches(text, self.pattern), lambda match: self.confirm(match.value)
        )
        scored = as_spans(validated, self.kind, self._score_in_context, base=self.base)
        return F.filter(scored, lambda span: span.base | (span.score >= min_score))

    def _score_in_context(self, match: Column) -> Column:
        def has_context(words: Sequence[str]) -> Column:
            return (
                concat_ws(" ", match.before, match.after)
                .rlike(rf"(?i)\b(?:{'|'.join(words)})\b")
                .cast("int")
            )

        adjusted = self.score + CONTEXT_WEIGHT * (
            has_context(self.context_words) - has_context(NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(least(greatest(adjusted, lit(0.0)), lit(1.0)), 2)


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("mail", "email", "contact", "write"),
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host"),
        _is_ip,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        0.7,
        ("card", "credit", "debit", "visa"),
        _is_card,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        ("phone", "tel", "call", "mobile"),
        _is_phone,
        base=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?!\w)",
        0.8,
        ("iban", "account", "bank", "transfer"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("ssn", "social security"),
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        ("phone", "telephone", "tel", "call", "mobile", "fax"),
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text, sorted by position. Null or empty text has no spans.

    Matches of the same type never overlap. A match that fails validation is dropped without retrying its substrings.
    """
    return let(
        null_to_empty(text),
        lambda content: sort_spans(
            [rule.spans(content, min_score) for rule in recognizers]
        ),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` and ``masked_text`` columns, replacing any existing columns with the same names.

    Rows are processed independently, so duplicates and null ids get no special handling. Null text stays null.
    """
    with_spans = with_struct_fields(
        docs, record(spans=find_pii_spans(col("text"), recognizers, min_score))
    )
    return with_spans.withColumn("masked_text", mask_spans(col("text"), col("spans")))
