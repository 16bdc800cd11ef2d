"""Test secret scanning. All credentials in this module are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from quadloom.llm.randomness import ENCODINGS, infer_encoding, randomness_tests
from tests.llm.support import create_df

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBeanDefinition",
    "usr/local/share/documentation/index",
    "this_is_a_rather_long_variable_name",
    "how-to-make-the-best-pancakes-in-2024",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "internationalizations",
    "12345678901234567890123",
    "-" * 40,
]


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def random_tokens(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


@pytest.mark.parametrize("encoding", ["hex", "base62"])
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding):
    docs_df = create_df(spark, enumerate(random_tokens(ENCODINGS[encoding], 64, 1500)))
    results = docs_df.select(
        randomness_tests(docs_df.text, infer_encoding(docs_df.text))
    ).collect()
    p_values = np.array([row[0] for row in results])
    assert (p_values < 0.05).mean(axis=0) == pytest.approx([0.05] * 4, abs=0.025)
    assert p_values.mean(axis=0) == pytest.approx([0.5] * 4, abs=0.05)


def test_each_randomness_test_detects_its_target_pattern(spark):
    docs_df = create_df(
        spark, enumerate(["0123456789abcdef" * 4, "08192a3b4c5d6e7f" * 4, "00ff" * 16])
    )
    results = docs_df.select(
        randomness_tests(docs_df.text, infer_encoding(docs_df.text))
    ).collect()
    ascending, alternating, skewed = (row[0] for row in results)
    assert ascending.symbols > 0.9 and ascending.serial < 1e-3
    assert alternating.symbols > 0.9 and alternating.runs < 1e-3
    assert skewed.symbols < 1e-3 and skewed.runs > 0.5
