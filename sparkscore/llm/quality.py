"""Line-level text quality filters, built from native Spark functions with no shuffle.

Each line is evaluated independently and removed if it violates a rule. A document is rejected if this removes too
much text, or if the original is too short or too repetitive. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from sparkscore.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    total,
    with_struct_fields,
)
from sparkscore.operators.columns import record

SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = r"[.!?:…。！？؟।]"
NOISE_MARK = r"[#*$%&!?~^{}\\]"
MENU_SEPARATOR = r"[|»›·•]| > "

# Lines that consist only of a link or button label.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "share this",
    "add to cart",
    "contact us",
)
# Phrases from legal notices, consent banners and browser warnings.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value exactly at a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_noise_percent: int = 10
    min_chars_between_separators: int = 25
    min_chars_around_boilerplate: int = 160
    max_stutter_percent: int = 50
    max_lost_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the fields of ``quality`` as columns, replacing any existing columns with the same names.

    Rows are evaluated independently, so duplicate rows and rows without an id get no special handling.
    """
    return with_struct_fields(docs, quality(col("text"), rules))


def quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and filter results. Null or empty text has no words and is rejected.

    Computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated n-gram) and ``base_failed`` (too
    short or too repetitive). From the line rules: ``line_faults`` (the rule violated by each removed line),
    ``clean_text``, ``n_lost_chars`` and the final decision ``kept``.
    """
    text = null_to_empty(text)

    def build_result(stats: Column, lines: Column) -> Column:
        non_blank_lines = F.filter(lines.text, lambda line: line.rlike(WORD_PATTERN))
        removed_lines = F.filter(lines, lambda line: line.fault.isNotNull())
        n_lost_chars = total(transform(removed_lines, lambda line: length(line.text)))
        too_repetitive = (
            100 * stats.n_repeat_words > rules.max_repeat_percent * stats.n_words
        )
        base_failed = (stats.n_words < rules.min_words) | too_repetitive
        return record(
            n_words=stats.n_words,
            word_chars=stats.word_chars,
            n_symbols=regexp_count(text, lit(SYMBOL)).cast("bigint"),
            n_dup_lines=let(
                non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
            ).cast("bigint"),
            n_repeat_words=stats.n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed
            & (
                100 * n_lost_chars
                <= rules.max_lost_percent * length(text).cast("bigint")
            ),
            n_lost_chars=n_lost_chars,
            line_faults=removed_lines.fault,
            clean_text=array_join(
                F.filter(lines, lambda line: line.fault.isNull()).text, "\n"
            ),
        )

    word_stats = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: _word_stats(words, rules.repeat_window),
    )
    checked_lines = transform(
        split(text, "\n"),
        lambda line: record(text=line, fault=first_line_violation(line, rules)),
    )
    return let(
        word_stats,
        lambda stats: let(checked_lines, lambda lines: build_result(stats, lines)),
    )


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null for a valid or blank line.

    - ``navigation``: a menu entry, or short items delimited by two or more separators.
    - ``boilerplate``: a short line with a boilerplate phrase. A longer paragraph that mentions one is kept.
    - ``punctuation``: no sentence-ending punctuation, or too many noise characters such as ``!!`` and ``$$$``.
    - ``stutter``: too much of the line consists of words that occur three or more times in a row.
    """
    n_chars = length(line).cast("bigint")
    is_menu = let(
        regexp_count(line, lit(MENU_SEPARATOR)).cast("bigint"),
        lambda n: (n >= 2) & (n_chars < rules.min_chars_between_separators * (n + 1)),
    )
    is_menu_entry = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_ENTRIES)})\W*+$")
    is_boilerplate = (n_chars < rules.min_chars_around_boilerplate) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_noisy = let(
        regexp_count(line, lit(NOISE_MARK)).cast("bigint"),
        lambda n: (n >= 3) & (100 * n > rules.max_noise_percent * n_chars),
    )
    repeated_runs = regexp_extract_all(line, lit(r"(?<!\S)(\S++)(?: \1(?!\S)){2,}+"), 0)
    n_repeated_chars = length(array_join(repeated_runs, "")).cast("bigint")
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_MARK) | is_noisy, "punctuation")
        .when(100 * n_repeated_chars > rules.max_stutter_percent * n_chars, "stutter")
    )


def _word_stats(words: Column, ngram_size: int) -> Column:
    def hash_ngrams(word_hashes: Column) -> Column:
        start_hashes = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - ngram_size + 1, lit(0))
        )
        return transform(
            start_hashes,
            lambda first, i: xxhash64(
                first, *[word_hashes[i + n] for n in range(1, ngram_size)]
            ),
        )

    ngram_hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return record(
        n_words=size(words).cast("bigint"),
        word_chars=length(concat_ws("", words)).cast("bigint"),
        n_repeat_words=let(
            ngram_hashes, lambda hashes: _count_repeated_words(hashes, ngram_size)
        ),
    )


def _count_repeated_words(ngram_hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams with a duplicate 64-bit hash. The sort only runs if a duplicate exists."""

    def find_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram.hash == get(ngrams, i - 1).hash)
            | (ngram.hash == get(ngrams, i + 1).hash),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    sorted_ngrams = sort_array(
        transform(
            ngram_hashes, lambda ngram_hash, start: record(hash=ngram_hash, start=start)
        )
    )
    repeated_starts = sort_array(let(sorted_ngrams, find_duplicates).start)
    return when(
        size(array_distinct(ngram_hashes)) < size(ngram_hashes),
        let(repeated_starts, count_covered_words),
    ).otherwise(0)
