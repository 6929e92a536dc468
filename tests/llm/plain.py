"""Brute-force reference implementations of the operators, written directly from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

Texts = dict[int, str | None]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def repeated_token_mask(
    docs: dict[int, Sequence], ngram_size: int
) -> dict[int, list[bool]]:
    """Return a per-document mask of the tokens covered by an n-gram that occurs more than once in the corpus."""
    ngram_counts = Counter(
        tokens[i : i + ngram_size]
        for tokens in docs.values()
        for i in range(len(tokens) - ngram_size + 1)
    )
    masks = {doc_id: [False] * len(tokens) for doc_id, tokens in docs.items()}
    for doc_id, tokens in docs.items():
        for i in range(len(tokens) - ngram_size + 1):
            if ngram_counts[tokens[i : i + ngram_size]] > 1:
                masks[doc_id][i : i + ngram_size] = [True] * ngram_size
    return masks


def remove_repeats(
    docs: dict[int, Sequence], ngram_size: int
) -> dict[int, tuple[int, int, int, list]]:
    """Remove repeated n-grams. Return each document's token, removed-token and removed-span counts, and remaining tokens."""
    return {
        doc_id: (
            len(mask),
            sum(mask),
            sum(is_repeated for is_repeated, _ in groupby(mask)),
            [
                token
                for token, is_repeated in zip(docs[doc_id], mask)
                if not is_repeated
            ],
        )
        for doc_id, mask in repeated_token_mask(docs, ngram_size).items()
    }


def similarity_components(
    texts: Texts, n_words: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, connected component and degree in the Jaccard similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tuple(words(ascii_lower(text)))
        shingles[doc_id] = {
            tokens[i : i + n_words]
            for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
        }
    component, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_shared = len(left & right)
        if n_shared and denominator * n_shared >= numerator * (
            len(left) + len(right) - n_shared
        ):
            degrees.update([left_id, right_id])
            min_root, max_root = sorted([component[left_id], component[right_id]])
            if min_root != max_root:
                component = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], degrees[doc_id])
        for doc_id in texts
    }


def contamination(
    texts: Texts, items: Sequence[tuple], ngram_size: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, number of words covered by a benchmark n-gram, and matched item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            item_ids_by_ngram[tokens[i : i + ngram_size]].add(item_id)
    results = {}
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in sizes:
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[tokens[i : i + size]]
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return results


def quality_measures(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat = sum(repeated_token_mask({0: tokens}, 8)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeat > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def base_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
