"""Statistical tests of whether a token was drawn uniformly at random from its alphabet."""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadloom.llm.expressions import array_sum, let

# Alphabets of common encodings, smallest first, each ordered by symbol value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "url base64": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Character classes whose frequencies differ most between natural language and random strings.
_CHAR_CLASSES = (
    "[0-9]",
    "[aeiou]",
    "[b-df-hj-np-tv-z]",
    "[AEIOU]",
    "[B-DF-HJ-NP-TV-Z]",
    "[+/_-]",
)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing every symbol of ``token``, or null."""
    matches = (
        F.when(token.rlike(rf"\A[{re.escape(alphabet)}]++\z"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return F.coalesce(*matches)


def randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values ``symbols``, ``kinds``, ``runs`` and ``serial``; low means non-random.

    The first two are chi-squared uniformity tests over individual symbols and over character
    classes; the latter retains its power on tokens shorter than their alphabet. ``runs`` counts
    transitions between the two halves of the alphabet, and ``serial`` tests lag-1 autocorrelation.
    """

    def compute_p_values(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centered = F.transform(
            F.split(token, ""), lambda c: F.position(c, alphabet) - midpoint
        )
        variance = (F.length(alphabet) ** 2 - 1) / 12
        return let(
            let(centered, _adjacent_products),
            lambda products: F.struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _char_class_uniformity_test(token, alphabet).alias("kinds"),
                _runs(products).alias("runs"),
                _serial_correlation_test(products, variance).alias("serial"),
            ),
        )

    alphabets = F.map_from_arrays(
        F.lit(list(ENCODINGS)), F.lit(list(ENCODINGS.values()))
    )
    return let(alphabets[encoding], compute_p_values)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of all tests using Simes' method, which holds for correlated tests."""

    def combine_p_values(tests: Column) -> Column:
        p_values = F.sort_array(
            F.array(tests.symbols, tests.kinds, tests.runs, tests.serial)
        )
        return F.array_min(F.transform(p_values, lambda p, rank: p * 4 / (rank + 1)))

    return let(randomness_tests(token, encoding), combine_p_values)


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    n_symbols = F.length(alphabet)
    length = F.octet_length(token)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda c: (length - F.octet_length(F.replace(token, c))) ** 2,
    )
    return _chi_squared_p_value(
        array_sum(squares, "double") * n_symbols / length - length, n_symbols - 1
    )


def _char_class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        probability = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        return let(
            probability * F.length(token),
            lambda expected: F.try_divide(
                (F.regexp_count(token, F.lit(pattern)) - expected) ** 2, expected
            ),
        )

    return let(
        F.array_compact(F.array(*map(chi_squared_term, _CHAR_CLASSES))),
        lambda terms: _chi_squared_p_value(
            array_sum(terms, "double"), F.size(terms) - 1
        ),
    )


def _adjacent_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )


def _runs(products: Column) -> Column:
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        (2.0 * sign_changes - F.size(products)) / F.sqrt(F.size(products))
    )


def _serial_correlation_test(products: Column, variance: Column) -> Column:
    return _two_sided_p_value(
        array_sum(products, "double") / variance / F.sqrt(F.size(products))
    )


def _chi_squared_p_value(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared p-value with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    z_score = (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    return let(z_score, lambda z: 0.5 + F.signum(z) * (_two_sided_p_value(z) - 1) / 2)


def _two_sided_p_value(z_score: Column) -> Column:
    """Approximate the two-sided normal p-value to within 0.3% (Boerjesson and Sundberg, 1979)."""

    def tail_probability(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.least(
            F.lit(1.0), 2 * density / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
        )

    return let(F.abs(z_score), tail_probability)
