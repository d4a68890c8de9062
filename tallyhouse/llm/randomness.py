"""Statistical tests of whether a string could have been sampled uniformly from its alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode secret keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest matching encoding, if any. The token must mix letters and digits."""
    chars = set(token)
    if chars.isdisjoint(digits) or not any(map(str.isalpha, chars)):
        return None
    return next(
        (name for name, alphabet in ENCODINGS.items() if chars.issubset(alphabet)), None
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability for ``dof`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half, shift = statistic / 2, dof % 2 / 2
    powers = (shift + n for n in range(dof // 2))
    series = sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if shift else 0))


def _fisher_combined_p_value(*p_values: float) -> float:
    """Combine the p-values of independent tests using Fisher's method."""
    statistic = -2 * sum(math.log(max(p, 1e-300)) for p in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def _char_class(character: str) -> tuple[bool, bool, bool]:
    return character.isupper(), character.islower(), character in "aeiou"


@cache
def _char_class_sizes(alphabet: str) -> Counter:
    return Counter(map(_char_class, alphabet))


def uniformity_test(token: str, alphabet: str) -> float:
    """Return a p-value for character uniformity from two independent Pearson chi-squared tests.

    The first compares character classes (uppercase, lowercase vowels, lowercase consonants, other)
    and the second compares characters within each class. They are kept separate because, for short
    tokens, the many within-class categories would mask the between-class signal.
    """
    sizes = _char_class_sizes(alphabet)
    class_counts = Counter(map(_char_class, token))
    between = (
        sum(n * n / sizes[char_class] for char_class, n in class_counts.items())
        * len(alphabet)
        / len(token)
    )
    within = sum(
        n * n * sizes[_char_class(c)] / class_counts[_char_class(c)]
        for c, n in Counter(token).items()
    )
    return _fisher_combined_p_value(
        chi_squared_tail(between - len(token), len(sizes) - 1),
        chi_squared_tail(
            within - len(token),
            sum(sizes[char_class] - 1 for char_class in class_counts),
        ),
    )


def runs_score(centred: Sequence[float]) -> float:
    """Return the runs test z-score, positive when same-sign runs are longer than expected."""
    n_pairs = len(centred) - 1
    sign_changes = sum(left * right < 0 for left, right in pairwise(centred))
    return (n_pairs - 2 * sign_changes) / math.sqrt(n_pairs)


def serial_correlation_score(centred: Sequence[float], variance: float) -> float:
    """Return the z-score of the lag-1 autocorrelation."""
    product_sum = sum(left * right for left, right in pairwise(centred))
    return product_sum / variance / math.sqrt(len(centred) - 1)


def order_test(token: str, alphabet: str) -> float:
    """Return the joint p-value of the runs and serial-correlation tests, adjusted for covariance."""
    size = len(alphabet)
    centred = [alphabet.index(character) - (size - 1) / 2 for character in token]
    variance = (size**2 - 1) / 12
    runs_z = runs_score(centred)
    serial_z = serial_correlation_score(centred, variance)
    correlation = (size / 4) ** 2 / variance
    return chi_squared_tail(
        runs_z**2 + (serial_z - correlation * runs_z) ** 2 / (1 - correlation**2), 2
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine all tests using Fisher's method. A small p-value is evidence against randomness."""
    alphabet = ENCODINGS[encoding]
    return _fisher_combined_p_value(
        uniformity_test(token, alphabet), order_test(token, alphabet)
    )
