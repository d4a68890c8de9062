"""Reference regexes for known secret formats, and error-rate checks for the randomness tests.

All keys, tokens and passwords in this file are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import pytest

from tallyhouse.llm import queries, randomness
from tallyhouse.llm.randomness import ENCODINGS

SECRET_NAME_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def key(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


def generate_identifier(rng):
    parts = rng.sample(
        "get set user account handler request buffer service table".split(), 5
    )
    return "".join(map(str.title, parts)) + str(rng.randrange(100))


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_key_p_values_are_approximately_uniform(encoding):
    rng = Random(5)
    keys = (key(rng, encoding, 40) for _ in range(1000))
    p_values = [randomness.randomness_p_value(token, encoding) for token in keys]
    assert (
        sum(p < 0.01 for p in p_values) <= 25
        and 430 <= sum(p < 0.5 for p in p_values) <= 570
    )


def test_randomness_checks_detect_non_random_patterns():
    sawtooth = [i - 7.5 for i in range(16)] * 3
    assert randomness.uniformity_test("0123456789abcdef" * 3, ENCODINGS["hex"]) > 0.99
    assert randomness.uniformity_test("0f" * 24, ENCODINGS["hex"]) < 1e-4
    assert randomness.runs_score(sawtooth) > 4
    assert randomness.serial_correlation_score(sawtooth, variance=255 / 12) > 4


def test_chi_squared_tail_matches_known_critical_values():
    for statistic, degrees_of_freedom in [
        (3.841, 1),
        (5.991, 2),
        (24.996, 15),
        (79.082, 60),
    ]:
        assert randomness.chi_squared_tail(
            statistic, degrees_of_freedom
        ) == pytest.approx(0.05, abs=1e-4)
