"""Detect keys, tokens and passwords using native Spark functions.

Regular expressions match secrets in known formats. For other formats, every long token is scored by the
log-likelihood ratio of two character-level Markov models, one for random strings and one for ordinary identifiers.
Training is a single aggregation over labelled samples; the fitted table has a fixed size and is inlined as a literal.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    position,
    regexp_extract,
    split,
    transform,
)

from sparkscore.llm.expressions import let, null_to_empty, total, with_struct_fields
from sparkscore.llm.spans import as_spans, sort_spans, mask_spans, find_matches
from sparkscore.operators.columns import record

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX_STRING = r"[0-9a-f]{16,}+"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"

ALPHABET = string.ascii_letters + string.digits + "+/_-="
# State 0 represents both the start of a token and any character outside the alphabet.
N_STATES = len(ALPHABET) + 1
# Fraction of each state's probability mass that is spread uniformly, so that one rare bigram cannot dominate the score.
SMOOTHING = 0.05
MIN_BITS = 12.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character bigram, in millibits. Positive values indicate a random string."""

    millibits: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train both models from rows of ``text`` and ``is_random``. Rows with a null in either are ignored."""
        bigrams = samples.filter(length("text") > 0).select(
            "is_random", explode(_transitions(col("text")))
        )
        transition_counts = Counter()
        state_counts = Counter()
        for is_random, transition, n in (
            bigrams.groupBy(*bigrams.columns).count().collect()
        ):
            transition_counts[is_random, transition] = n
            state_counts[is_random, transition // N_STATES] += n

        def estimate_prob(is_random: bool, transition: int) -> float:
            state_count = state_counts[is_random, transition // N_STATES]
            empirical_prob = (
                transition_counts[is_random, transition] / state_count
                if state_count
                else 1 / N_STATES
            )
            return (1 - SMOOTHING) * empirical_prob + SMOOTHING / N_STATES

        ratios = (
            estimate_prob(True, transition) / estimate_prob(False, transition)
            for transition in range(N_STATES**2)
        )
        return cls(tuple(round(1000 * math.log2(ratio)) for ratio in ratios))

    def bits(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in bits: positive if it is more likely random than ordinary."""
        table = split(lit(",".join(map(str, self.millibits))), ",").cast("array<int>")
        return (
            total(transform(_transitions(token), lambda transition: table[transition]))
            / 1000
        )


def _transitions(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: N_STATES * coalesce(get(states, i - 1), lit(0)) + state,
        )

    return let(
        transform(split(token, ""), lambda char: position(char, lit(ALPHABET))),
        encode_transitions,
    )


def find_secret_spans(
    text: Column, model: RandomnessModel, min_bits: float = MIN_BITS
) -> Column:
    """Return the spans of detected secrets, sorted by position and scored in bits. Null or empty text has none.

    The base kinds are ``assign`` (a name such as ``password`` with its value), ``access`` (cloud access keys) and
    ``hex``. The model adds the kind ``random`` for tokens of 16 or more characters that score at least ``min_bits``.
    """

    def score_match(match: Column) -> Column:
        return model.bits(match.value)

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match.value, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS

    def scan(full_text: Column) -> Column:
        candidate_spans = as_spans(
            find_matches(full_text, LONG_TOKEN), "random", score_match, base=False
        )
        return sort_spans(
            [
                as_spans(
                    F.filter(find_matches(full_text, ASSIGNMENT), has_long_value),
                    "assign",
                    score_match,
                    base=True,
                ),
                as_spans(
                    find_matches(full_text, ACCESS_KEY),
                    "access",
                    score_match,
                    base=True,
                ),
                as_spans(
                    find_matches(full_text, HEX_STRING), "hex", score_match, base=True
                ),
                F.filter(candidate_spans, lambda span: span.score >= min_bits),
            ]
        )

    return let(null_to_empty(text), scan)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = MIN_BITS
) -> DataFrame:
    """Add ``spans`` and ``masked_text`` columns, replacing any existing columns with the same names.

    Rows are scanned independently, so duplicate rows and rows without an id get no special handling. Null text
    stays null.
    """
    scanned_docs = with_struct_fields(
        docs, record(spans=find_secret_spans(col("text"), model, min_bits))
    )
    return scanned_docs.withColumn("masked_text", mask_spans(col("text"), col("spans")))
