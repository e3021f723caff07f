"""Statistical tests of whether a token's characters are independent and uniform, using built-in expressions.

Each test returns a p-value, which is small for words, identifiers and patterns, and uniform for generated keys.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    cbrt,
    coalesce,
    greatest,
    least,
    lit,
    position,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    signum,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ratewake.functions.arrays import let

# Encodings as (name, detection pattern, alphabet), in matching order. Encodings with small alphabets require both
# digits and letters; otherwise any long word would be classified as Base32.
ENCODINGS = (
    ("hex", r"^(?=.*\d)(?=.*\D)[0-9a-f]+$", digits + "abcdef"),
    ("hex", r"^(?=.*\d)(?=.*\D)[0-9A-F]+$", digits + "ABCDEF"),
    ("base32", r"^(?=.*\d)(?=.*\D)[A-Z2-7]+$", ascii_uppercase + "234567"),
    ("base36", r"^(?=.*\d)(?=.*\D)[0-9a-z]+$", digits + ascii_lowercase),
    ("base36", r"^(?=.*\d)(?=.*\D)[0-9A-Z]+$", digits + ascii_uppercase),
    ("base62", r"^[A-Za-z0-9]+$", ascii_uppercase + ascii_lowercase + digits),
    ("base64", r"^[A-Za-z0-9+/]+$", ascii_uppercase + ascii_lowercase + digits + "+/"),
    (
        "base64url",
        r"^[A-Za-z0-9_-]+$",
        ascii_uppercase + ascii_lowercase + digits + "-_",
    ),
    (
        "mixed",
        r"^[A-Za-z0-9+/_-]+$",
        ascii_uppercase + ascii_lowercase + digits + "+/-_",
    ),
)

# Character classes whose counts are large enough to test even in a short token.
_SYMBOL_CLASSES = ("0-9", "A-Z", "aeiou", "b-df-hj-np-tv-z", "+/_-")

# Bigrams common in natural text: those within a run such as "Word", "WORD" or "2024", those ending in a lowercase
# letter (counted a second time), and a vowel next to a consonant.
_NATURAL_BIGRAM_PATTERNS = (
    r"[A-Za-z](?=[a-z])|[A-Z](?=[A-Z])|[0-9](?=[0-9])",
    r"[A-Za-z](?=[a-z])",
    r"(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])",
)

# Maps characters that are equivalent under those patterns to a single representative.
_LETTER_CLASSES = "".join(
    "a" if letter in "aeiou" else "b" for letter in ascii_lowercase
)
_CHAR_CLASS_TABLE = str.maketrans(
    ascii_lowercase + ascii_uppercase + digits + "+/_-",
    _LETTER_CLASSES + _LETTER_CLASSES.upper() + "0" * 10 + "-" * 4,
)

# Abramowitz and Stegun's formula 26.2.17 for the tail of the normal distribution.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def approximate_tail(z: Column) -> Column:
        polynomial = lit(0.0)
        for coefficient in reversed(_TAIL_COEFFICIENTS):
            polynomial = (polynomial + coefficient) / (1 + _TAIL_SCALE * F.abs(z))
        return F.abs(
            (z < 0).cast("double")
            - polynomial * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        )

    return let(z, approximate_tail)


def _chi_squared_p_value(observed: Column, expected: Column) -> Column:
    """Run Pearson's test on the cells with a nonzero expected count, using the Wilson-Hilferty approximation."""
    terms = array_compact(
        zip_with(
            observed, expected, lambda obs, exp: try_divide(F.pow(obs - exp, 2), exp)
        )
    )

    def compute_p_value(terms: Column) -> Column:
        dof = F.size(terms) - 1
        variance = 2 / (9 * dof)
        return normal_tail(
            (cbrt(_sum_by(terms, lambda term: term) / dof) - 1 + variance)
            / sqrt(variance)
        )

    return let(terms, compute_p_value)


def uniformity_p(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test that all characters in the alphabet are equally frequent."""
    counts = transform(
        split(alphabet, ""),
        lambda char: F.length(token) - F.length(replace(token, char)),
    )
    return _chi_squared_p_value(
        counts, array_repeat(F.length(token) / F.length(alphabet), F.length(alphabet))
    )


def class_uniformity_p(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value with characters binned into digits, uppercase, vowels, consonants and punctuation."""

    def count_by_class(text: Column) -> Column:
        return array(
            *(
                F.length(regexp_replace(text, f"[^{char_class}]+", ""))
                for char_class in _SYMBOL_CLASSES
            )
        )

    expected = transform(
        count_by_class(alphabet),
        lambda class_size: class_size / F.length(alphabet) * F.length(token),
    )
    return _chi_squared_p_value(count_by_class(token), expected)


def _serial_correlation_p_value(scores: Column, correction: int = 0) -> Column:
    """Run a two-sided test on the sum of products of adjacent scores, which must have mean 0 and variance 1."""

    def compute_p_value(scores: Column) -> Column:
        num_pairs = F.size(scores) - 1
        product_sum = _sum_by(
            sequence(lit(1), num_pairs), lambda i: scores[i - 1] * scores[i]
        )
        return least(
            lit(1.0),
            2 * normal_tail((F.abs(product_sum) - correction) / sqrt(num_pairs)),
        )

    return let(scores, compute_p_value)


def _standard_scores(token: Column, alphabet: Column) -> Column:
    size = F.length(alphabet)
    mean = (size + 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return transform(
        split(token, ""), lambda char: (position(char, alphabet) - mean) / stddev
    )


def runs_p(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet, with continuity correction."""
    return _serial_correlation_p_value(
        transform(_standard_scores(token, alphabet), lambda score: signum(score)),
        correction=1,
    )


@cache
def _natural_bigram_cumulants(alphabet: str, length: int) -> list[float]:
    """Return the first four cumulants of the ``_NATURAL_BIGRAM_PATTERNS`` match count in a very short random token."""
    class_sizes = Counter(alphabet.translate(_CHAR_CLASS_TABLE))
    pmf: Counter[int] = Counter()
    for token in map("".join, product(class_sizes, repeat=length)):
        num_matches = sum(
            len(re.findall(pattern, token)) for pattern in _NATURAL_BIGRAM_PATTERNS
        )
        pmf[num_matches] += math.prod(
            class_sizes[char] / len(alphabet) for char in token
        )
    mean = sum(num_matches * prob for num_matches, prob in pmf.items())
    m2, m3, m4 = (
        sum((n - mean) ** power * prob for n, prob in pmf.items())
        for power in (2, 3, 4)
    )
    return [mean, m2, m3, m4 - 3 * m2**2]


def _count_tail_probability(count: Column, cumulants: Column) -> Column:
    """Approximate ``P(X >= count)``, correcting for skewness (Wilson-Hilferty) and kurtosis (Cornish-Fisher)."""
    skewness, kurtosis = (
        cumulants[order - 1] / F.pow(cumulants[1], order / 2) for order in (3, 4)
    )
    z_score = (count - 0.5 - cumulants[0]) / sqrt(cumulants[1])
    skew_corrected_z = (
        6 / skewness * (cbrt(1 + skewness * z_score / 2) - 1) + skewness / 6
    )
    kurtosis_correction = greatest(1.5 * skewness * skewness - kurtosis, lit(0.0)) / 24
    return let(
        skew_corrected_z,
        lambda z: normal_tail(z + kurtosis_correction * z * (z * z - 3)),
    )


def class_runs_p(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a one-sided runs test on character classes. ``alphabet`` must come from ``ENCODINGS``.

    Identifiers such as ``maxRowsPerFile`` have character frequencies as uniform as a short key's. However, they have
    too few runs of digits, uppercase and lowercase letters, and too many runs of vowels and consonants.
    """
    alphabets = [chars for *_, chars in ENCODINGS]
    index = (array_position(lit(alphabets), alphabet) - 1).cast("int")
    len4_cumulants, len5_cumulants = (
        lit([_natural_bigram_cumulants(chars, n) for chars in alphabets])[index]
        for n in (4, 5)
    )
    # Only adjacent bigrams are dependent, so the cumulants can be extrapolated linearly in the token length.
    cumulants = zip_with(
        len4_cumulants,
        len5_cumulants,
        lambda len4, len5: len4 + (F.length(token) - 4) * (len5 - len4),
    )
    num_matches = sum(
        regexp_count(token, lit(pattern)) for pattern in _NATURAL_BIGRAM_PATTERNS
    )
    return let(
        cumulants,
        lambda token_cumulants: _count_tail_probability(num_matches, token_cumulants),
    )


def serial_correlation_p(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the characters' positions in the alphabet."""
    return _serial_correlation_p_value(_standard_scores(token, alphabet))


def run_randomness_tests(token: Column) -> Column:
    """Return the narrowest matching ``encoding`` and the combined ``p_value`` for a token of two or more characters.

    The tests are not independent, so their p-values are combined with the Bonferroni correction.
    """
    tests = uniformity_p, class_uniformity_p, runs_p, class_runs_p, serial_correlation_p
    candidate_encodings = (
        when(
            token.rlike(pattern),
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
        )
        for name, pattern, alphabet in ENCODINGS
    )

    def run_tests(encoding: Column) -> Column:
        p_value = least(
            lit(1.0),
            *(len(tests) * test(token, encoding["alphabet"]) for test in tests),
        )
        return struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(coalesce(*candidate_encodings), run_tests)
