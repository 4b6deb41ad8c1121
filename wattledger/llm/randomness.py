"""Statistical tests of whether a token could have been drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_CHAR_VALUES = {
    name: {char: value for value, char in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers `token`, if any. Numbers and single-case words return None."""
    if token.isdigit() or token.isalpha() and (token.islower() or token.isupper()):
        return None
    token_chars = set(token)
    return next(
        (name for name, values in _CHAR_VALUES.items() if token_chars <= values.keys()),
        None,
    )


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def uniformity_test(counts: Iterable[int], shares: Sequence[float]) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty cube-root approximation."""
    counts = list(counts)
    total, dof = sum(counts), len(shares) - 1
    statistic = sum(
        (count - total * share) ** 2 / (total * share)
        for count, share in zip(counts, shares, strict=True)
    )
    variance = 2 / (9 * dof)
    return _upper_tail(
        ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


def runs_test(bits: Sequence[bool]) -> float:
    """Return the two-sided p-value for the number of runs, assuming independent, unbiased bits."""
    num_pairs = len(bits) - 1
    transitions = sum(previous != current for previous, current in pairwise(bits))
    return 2 * _upper_tail(abs(2 * transitions - num_pairs) / math.sqrt(num_pairs))


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the two-sided p-value for the lag-1 autocorrelation of `values`."""
    size = len(values)
    mean = sum(values) / len(values)
    sum_of_squares = sum((value - mean) ** 2 for value in values)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum(
            (previous - mean) * (current - mean)
            for previous, current in pairwise(values)
        )
        / sum_of_squares
    )
    return 2 * _upper_tail(abs(correlation + 1 / size) * math.sqrt(size + 2))


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value: roughly uniform for random tokens, and near 0 for words, names and patterns."""
    alphabet = _CHAR_VALUES[encoding]
    classes = ENCODINGS[encoding]
    char_counts = Counter(token)
    size = len(alphabet)
    values = [alphabet[char] for char in token]
    p_values = [
        uniformity_test((char_counts[char] for char in alphabet), [1 / size] * size),
        # Per-character counts are too sparse for short tokens, so also test the counts per character class.
        uniformity_test(
            (sum(char_counts[char] for char in chars) for chars in classes),
            [len(chars) / size for chars in classes],
        ),
        runs_test([2 * value >= size for value in values]),
        serial_correlation_test(values),
    ]
    return 1 - (1 - min(p_values)) ** len(p_values)
